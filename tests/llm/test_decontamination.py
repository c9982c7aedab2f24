"""Benchmark items in documents: copied, re-parameterised and merely similar ones."""

from paddock.llm.decontamination import find_benchmark_items
from tests.llm.rows import COLUMNS, odd_rows, prose

# Made-up benchmark questions.
QUESTION = "On Monday the baker Anna buys 12 eggs and gives 5 to her friend Tom, so how many of the 12 eggs does Anna keep?"
PLAIN = "the quick heron stands beside the frozen lake and waits for the first fish of the morning to move"
ITEMS = [(1, QUESTION), (2, PLAIN), (3, "too short"), (4, None), (1, QUESTION)]
DOCS = [
    (1, prose(1) + " " + QUESTION + " " + prose(2)),
    (2, "So. " + QUESTION.replace("12", "30").replace("5", "7").replace("Anna", "Mary").replace("Tom", "Paul")),
    (3, QUESTION.replace("12", "30", 1)),  # one value became two: not the same question
    (4, prose(4) + "\n" + PLAIN.upper()), (5, PLAIN[:40]), (6, "too short"), (7, None), (8, ""), (9, f"{PLAIN} {PLAIN}"), (9, f"{PLAIN} {PLAIN}"),
]


def test_finds_copies_and_reworded_items(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (4, 2), (9, 2)}
    assert {k: r.reworded for k, r in got.items()} == {(1, 1): False, (2, 1): True, (4, 2): False, (9, 2): False}
    assert got[9, 2].word_at == 0 and got[9, 2].share == 1.0 and got[2, 1].word_at == 1


def test_shuffled_index_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.decontamination.BROADCAST_WINDOWS", 0)
    test_finds_copies_and_reworded_items(spark)


def test_odd_rows_are_clean_and_empty_tables_work(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame(odd_rows(), COLUMNS)
    assert find_benchmark_items(docs, items).count() == 0
    assert find_benchmark_items(docs.limit(0), items).count() == find_benchmark_items(docs, items.limit(0)).count() == 0


def test_finds_copies_with_a_word_more_or_less_and_long_passages(spark):
    words = PLAIN.split()
    long = " ".join(f"{w}{i}" for i in range(3) for w in words)
    docs = [(1, " ".join([*words[:10], "very", *words[10:]])), (2, " ".join(words[:10] + words[11:])), (3, "So " + " ".join(long.split()[15:37]) + " ends."),
            (4, " ".join(words[:10]) + " " + prose(1) + " " + " ".join(words[10:])), (5, " ".join(words[:10]))]
    items = spark.createDataFrame([(1, PLAIN), (2, long)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert got == {(1, 1), (2, 1), (3, 2)}


def test_finds_reworded_items_whose_sentences_begin_with_names(spark):
    item = "Anna has 12 eggs. Anna sells 5 eggs. Anna buys 3 more.\nAnna eats 2 eggs. The rest is for Tom."
    docs = spark.createDataFrame([(1, item.replace("Anna", "Mary").replace("12", "40")), (2, item.replace("Anna sells", "Mary sells"))], "doc_id long, text string")
    got = find_benchmark_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.share, r.reworded) for r in got] == [(1, 1.0, True)]
