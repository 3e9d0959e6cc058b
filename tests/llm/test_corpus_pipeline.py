"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars long"


def test_unlabelled_documents_stay_if_they_have_a_letter(spark):
    rows = [(1, "some plain words", None, 16), (2, "中文", None, 2), (3, None, None, None), (4, "", None, 0), (5, "12 34!", None, 6)]
    got = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {(r["doc_id"], r["text"], r["lang"]) for r in got} == {(1, rows[0][1], "und"), (2, rows[1][1], "und")}


def test_near_copies_without_an_id_are_dropped(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, a), (None, a.upper()), (None, b), (None, b.upper()), (None, b), (None, c), (7, d), (7, a.title())]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], COLUMNS)
    got = sorted((r["doc_id"] or 0, r["text"].lower()) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert got == [(0, b), (0, c), (1, a), (7, d)]


def test_credentials_are_masked_without_an_id(spark):
    # The credential is made up for the test.
    rows = [(None, 'the token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" of'), (None, "only words here"), (3, "more words")]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], COLUMNS)
    got = {r["text"] for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert got == {'the token = "[secret]" of', "only words here", "more words"}


def test_cut_passages_leave_line_breaks_and_other_columns(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(1, f"first part\n{passage}"), (2, f"head  one\n\n{passage}\n\nnew line\nlast "), (3, f"start\n\n{passage}\n"), (4, passage)]
    docs = spark.createDataFrame([(i, t, "en", 0, "kept", 7) for i, t in rows], COLUMNS + ", kept_text string, n_removed int")
    got = {r["doc_id"]: tuple(r)[1:] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {i: (t, "en", len(t), "kept", 7) for i, t in (
        (1, rows[0][1]), (2, "head  one\n\nnew line\nlast "), (3, "start"))}


def test_run_packs_what_every_stage_keeps(spark, tmp_path):
    # Made-up documents: a near copy, one without letters, one with a shared passage and a made-up credential.
    passage, other = (" ".join(f"{name}{i}" for i in range(70)) for name in ("word", "term"))
    rows = [(1, passage), (2, passage.upper()), (3, "12 34"), (4, f'{other} {passage} token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"')]
    spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {}
    for p in pieces:
        ids[p["doc_id"]] = ids.get(p["doc_id"], b"") + p["ids"]
    want = {1: passage, 4: f'{other} token = "[secret]"'}
    assert ids == {i: b"".join(n.to_bytes(4, "little") for n in [*library.encode(t, add_special_tokens=False).ids, 2]) for i, t in want.items()}
