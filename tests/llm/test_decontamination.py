"""Benchmark matches on small made-up questions: copies, exchanged figures, and near misses."""

from marquee.llm.decontamination import benchmark_matches, without_benchmark

QUESTION = "A farmer named Alice sells 12 eggs for 30 dollars and then Alice buys 12 apples at the market"
ITEMS = [(1, QUESTION), (2, "what is a prime"), (3, None), (4, ""), (1, QUESTION), (None, "no id but many words stand here in this item")]
FILLER = "Some other words stand here before the text. "


def test_copies_and_reworded_questions_are_found(spark):
    docs = [
        (1, FILLER + QUESTION + ". More follows."),
        (2, FILLER + QUESTION.replace("Alice", "Robert").replace("12", "450").replace("30", "7")),
        (3, FILLER * 20),
        (4, None),
        (5, ""),
        (6, "Is this what is a prime?"),
        # Same template, but one name and one number stand for several values.
        (7, "A farmer named Bob sells 1 eggs for 2 dollars and then Carol buys 3 apples at the market"),
        (None, QUESTION),
        (1, "Only an id is shared with the first row here, and nothing else at all"),
    ]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item_id int, hash string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.reworded) for r in benchmark_matches(frame, benchmark).collect()}
    assert got == {(1, 1, False), (2, 1, True), (6, 2, False), (None, 1, False)}
    kept = without_benchmark(frame, benchmark)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 7]


def found(spark, items, docs):
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id, r.reworded) for r in benchmark_matches(frame, benchmark).collect()}


def words(start, n):
    """Made-up words, no two alike."""
    letters = "abcdefghij"
    return ["w" + "".join(letters[int(d)] for d in str(i)) for i in range(start, start + n)]


def test_items_made_of_slots_are_found_by_their_own_words(spark):
    item = "12 15 27 31 44 75 8 9 17 23 29 52 61 4 65 70 11 81"
    other = "13 16 29 32 45 77 9 1 10 24 30 54 62 5 67 71 12 83"
    names = "we met Anna Berta Carla Dora Emma Frida Greta Hanna Ida Jana Karla Lena"
    assert found(spark, [item, names], [FILLER + item, FILLER + other, FILLER + names]) == {(0, 0, False), (2, 1, False)}


def test_slots_are_compared_where_their_window_stands(spark):
    item = words(1000, 40)
    item[4:6], item[31:33] = ["5", "km"], ["8", "km"]
    edited = [*item[:26], "inserted", *item[26:]]
    assert found(spark, [" ".join(item)], [" ".join(edited)]) == {(0, 0, False)}


def test_edited_words_do_not_hide_an_item(spark):
    short, long = words(1000, 15), words(2000, 38)
    edits = [" ".join("edited" if i in places else w for i, w in enumerate(item)) for item, places in ((short, {7}), (short, {5, 10}), (long, {9, 18, 28}))]
    edits.append(" ".join([*long[:19], *words(3000, 6), *long[19:]]))
    assert found(spark, [" ".join(short), " ".join(long)], [FILLER + e for e in edits]) == {(0, 0, False), (1, 0, False), (2, 1, False), (3, 1, False)}


def test_a_repeated_phrase_is_no_copy(spark):
    item = words(1000, 39)
    phrase = " ".join(item[10:18])
    assert found(spark, [" ".join(item)], [" ".join(f"{phrase} {' '.join(words(2000 + 9 * i, 9))}" for i in range(20))]) == set()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs, none).count() == 0
    assert benchmark_matches(docs.limit(0), spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0
