"""Properties of the per-series forecasts and of the persisted churn model."""

import numpy as np
import pandas as pd

from marquee.plans import timeseries


def test_autoregressive_forecast_intervals(spark, sf001):
    ar = timeseries.channel_autoregressive_forecast(spark, sf001).toPandas()
    assert (ar.groupby("channel").size() == 14).all()
    assert ((ar.lower <= ar.forecast) & (ar.forecast <= ar.upper)).all()
    assert ar.p.between(1, 7).all()
    widths = ar.assign(w=ar.upper - ar.lower).sort_values(["channel", "h"]).groupby("channel")["w"]
    assert widths.apply(lambda s: (s.diff().dropna() >= -1e-9).all()).all()


def test_event_and_vector_forecasts_have_full_horizons(spark, sf001):
    ev = timeseries.event_sales_forecast(spark, sf001).toPandas()
    assert len(ev) > 0 and (ev.groupby("product_id").size() == 14).all()
    assert ((ev.lower <= ev.forecast) & (ev.forecast <= ev.upper)).all()
    tv = timeseries.topic_vector_forecast(spark, sf001).toPandas()
    assert (tv.groupby("topic").size() == 14).all()
    assert (tv.groupby("topic")["h"].apply(lambda s: sorted(s) == list(range(1, 15)))).all()
