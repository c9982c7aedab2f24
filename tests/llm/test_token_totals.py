"""Token totals after signed batches against a recount."""

import os

from tokenizers import Tokenizer

from paddock.llm.packing import tokenizer_file
from paddock.llm.token_totals import TokenTotals
from paddock.llm.tokens import WordIds
from tests.llm.rows import COLUMNS, odd_rows, prose

CHANGES = COLUMNS + ", change string"


def recount(rows):
    tokenizer, out = Tokenizer.from_file(tokenizer_file()), {}
    for _, text, lang, source in rows:
        docs, tokens = out.get((source, lang), (0, 0))
        out[source, lang] = docs + 1, tokens + len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    return out


def test_batches_equal_a_recount_and_repeat_safely(spark, tmp_path):
    totals = TokenTotals.create(spark, str(tmp_path / "totals"))
    rows, path = odd_rows(), tokenizer_file()
    now = lambda: {(r.source, r.lang): (r.docs, r.tokens) for r in totals.totals().collect()}
    first = spark.createDataFrame([(*r, "insert") for r in rows], CHANGES)
    assert totals.apply("1", first, path, "a") and now() == recount(rows)
    assert not totals.apply("1", first, path, "a") and now() == recount(rows)
    changes = [(5, prose(50), "fr", "s9", "revise"), (40, None, None, None, "delete"), (999, None, None, None, "delete"), (300, "new one", "en", "s0", "insert")]
    assert totals.apply("2", spark.createDataFrame(changes, CHANGES), path, "a")
    left = [r for r in rows if r[0] not in (5, 40)] + [(5, prose(50), "fr", "s9"), (300, "new one", "en", "s0")]
    assert now() == recount(left)
    # What a stopped run leaves behind is never counted.
    stray = spark.createDataFrame([("s0", "en", "a", 9, 9, "stray")], "source string, lang string, tokenizer string, docs long, tokens long, run string")
    stray.write.mode("append").parquet(str(tmp_path / "totals" / "totals"))
    assert now() == recount(left)


def test_word_ids_equal_the_tokenizer_on_odd_texts():
    own, tokenizer = WordIds(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    texts = [t or "" for _, t, *_ in odd_rows()] + ["can't WE'LL x.’s <|endoftext|>. <|ENDOFTEXT|>! a b　c 12,345.67 €5. é. é, $$$!! \x1c a\x1cb ǅ. ½, x²."]
    for t in texts:
        assert own.of(t.encode()) == b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(t, add_special_tokens=False).ids)
    assert os.path.exists(tokenizer_file())
