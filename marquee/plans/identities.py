"""Buyers registered several times: all registrations of one person under a common id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import parse_date
from marquee.functions.text import fold_text
from marquee.operators.components import connected_components
from marquee.plans.common import write_and_reload
from marquee.plans.contacts import clean_email
from marquee.session import work_path


def person_ids(registrations: DataFrame) -> DataFrame:
    """The person behind each registration: ``registration_id``, ``person_id`` and ``n_registrations``.

    Two registrations are linked by a common valid email, or by a common full name
    and birth date; case and accents of names do not matter. Persons are the
    groups that any chain of links joins, named by their smallest registration.
    Takes ``registration_id``, ``firstname``, ``lastname``, ``birthdate`` and ``email``.
    """
    spark = registrations.sparkSession
    first, last = (F.nullif(fold_text(c), F.lit("")) for c in ("firstname", "lastname"))
    # concat() is NULL when any part is, so a gap in the name or date gives no key.
    person = F.concat(F.lit("person|"), first, F.lit(" "), last, F.lit("|"), parse_date("birthdate").cast("string"))
    traits = F.array_compact(F.array(F.concat(F.lit("email|"), clean_email("email")), person))
    keyed = write_and_reload(registrations.select("registration_id", F.explode(traits).alias("trait")), work_path(spark, "registration-traits", fresh=True))
    # Everyone links to the first registration with the trait, never to each other. The table
    # of firsts is stored, so that the join can split a trait that very many share.
    firsts = keyed.groupBy("trait").agg(F.min("registration_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    firsts = write_and_reload(firsts, work_path(spark, "registration-firsts", fresh=True))
    persons = connected_components(keyed.join(firsts, "trait"), "registration_id", "first")
    sizes = persons.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    found = persons.join(sizes, "component").select(F.col("node").alias("registration_id"), "component", "size")
    return registrations.select("registration_id").join(found, "registration_id", "left").select(
        "registration_id", F.coalesce("component", "registration_id").alias("person_id"), F.coalesce("size", F.lit(1)).alias("n_registrations")
    )
