from __future__ import annotations

import os
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillstream.llm import duplicate_passages, exact_dedup, jaccard_join


def test_exact_copies_by_names_of_small_blocks(documents, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    want = {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    for block_chars in (7, exact_dedup.BLOCK_CHARS):
        assert {tuple(r) for r in exact_dedup.copy_groups(documents, block_chars=block_chars).collect()} == want
    kept = exact_dedup.drop_copies(documents.unionByName(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_exact_copies_match_reference_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(odd, 'documents.parquet')}')")
    want = set(con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())
    assert {tuple(r) for r in exact_dedup.exact_duplicates(spark, odd).collect()} == want


def _words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def near_groups(texts: dict) -> dict:
    """Every pair compared: id -> (number of shingles, smallest linked id)."""
    sets = {}
    for i, text in texts.items():
        words = _words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_match_all_pairs(documents, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copy_groups(documents).collect()}
    assert got == near_groups(texts)


def test_chains_of_near_copies(spark):
    # Made-up chain: each text changes another word of the one before, so its ends are far apart.
    words = [f"w{i}" for i in range(80)]
    texts = {0: " ".join(words)}
    for i in range(1, 12):
        words[i * 6] = f"changed{i}"
        texts[i] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copy_groups(frame).collect()}
    assert got == near_groups(texts)
    assert {c for _, c in got.values()} == {0}


def test_repeated_passages_match_all_windows(documents, texts):
    first = {}
    words = {i: _words(texts[i]) for i in sorted(texts)}
    for i, own in words.items():
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k:k + 50]), i)
    want = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < i for j in range(50)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in duplicate_passages.without_duplicate_spans(documents).collect()}
    assert got == want


def test_factors_point_to_the_words_of_an_earlier_document(spark):
    # Made-up texts: the last joins long parts of the others, one of them twice, and a part too short to count.
    words = {i: [f"t{i}w{k}" for k in range(300)] for i in range(3)}
    words[3] = words[0][10:190] + words[1][:120] + ["new"] + words[2][5:54] + ["new"] + words[0][10:190] + words[2][200:]
    words[4] = words[3][100:400]
    frame = spark.createDataFrame([(i, " ".join(own)) for i, own in words.items()], "doc_id long, text string")
    rows = {r.doc_id: r for r in duplicate_passages.without_duplicate_spans(frame).collect()}
    assert [tuple(f) for f in rows[3].factors] == [(0, 180, 0, 10), (180, 120, 1, 0), (351, 180, 0, 10), (531, 100, 2, 200)]
    assert sum(f.words for f in rows[4].factors) == rows[4].n_removed == 300
    for i, row in rows.items():
        for f in row.factors:
            assert f.source_id < i and words[i][f.first:f.first + f.words] == words[f.source_id][f.source_first:f.source_first + f.words]


def test_null_and_repeated_ids_keep_their_different_texts(spark):
    # Made-up documents: 20 texts that share no words, with null and repeated ids, and copies of the first.
    texts = [" ".join(f"t{i}w{k}" for k in range(30)) for i in range(20)]
    rows = [(None if i % 2 else 7, text) for i, text in enumerate(texts)] + [(None, texts[0]), (3, texts[0]), (3, texts[1] + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("src1")})
    distinct = corpus_pipeline.distinct_documents(spark, docs, "").cache()
    assert sorted((r.doc_id or 0, r.text) for r in distinct.collect()) == sorted((i or 0, t) for i, t in rows[:20] + rows[22:])
    different = corpus_pipeline.different_documents(spark, distinct, "").cache()
    want = [*rows[:1], *rows[2:20], rows[22]]
    assert sorted((r.doc_id or 0, r.text) for r in different.collect()) == sorted((i or 0, t) for i, t in want)
    mixed = corpus_pipeline.mixed_documents(spark, different, "").collect()
    # A single source fills its budget of nine tenths of the words.
    assert len(mixed) == len({r.text for r in mixed}) == 18 and {r.doc_id for r in mixed} >= {None, 7}


def test_stages_leave_clashing_columns_alone(spark, documents):
    names = ("row", "_row", "id", "at", "key", "epochs", "name", "component_id", "copies")
    docs = documents.withColumns({name: F.lit(f"own {name}") for name in names})
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.different_documents, corpus_pipeline.mixed_documents):
        docs = stage(spark, docs, "")
        rows = docs.collect()
        assert rows and set(docs.columns) == {*documents.columns, *names}
        assert all(r[name] == f"own {name}" for r in rows for name in names)


def test_rows_without_an_id_are_in_no_group(spark):
    frame = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (None, None)], "doc_id long, text string")
    assert [tuple(r) for r in jaccard_join.near_copy_groups(frame).collect()] == [(3, 1, 3)]


@pytest.mark.parametrize("operator", [
    exact_dedup.copy_groups, jaccard_join.near_copy_groups, duplicate_passages.without_duplicate_spans,
])
def test_no_documents_give_no_rows(no_documents, operator):
    assert operator(no_documents).count() == 0
