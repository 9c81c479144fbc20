"""End-to-end tests for the jobs and the corpus pipeline, using sample tables and synthetic rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starcast.llm import jobs
from starcast.llm.url_filter import Vocabulary
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    documents,
    random_words,
)


@pytest.fixture(scope="module")
def rows(spark, small_data):
    return list(
        row_multiset(jobs.read(spark, small_data, "documents"), "doc_id", "text")
    )


def test_line_dedup(spark, small_data):
    rows = list(
        row_multiset(
            jobs.read(spark, small_data, "documents"), "doc_id", "text", "source"
        )
    )
    assert row_multiset(jobs.line_dedup(spark, small_data)) == Counter(
        brute_force.remove_boilerplate_lines(rows, 10)
    )


def test_exact_dedup(spark, small_data, rows):
    assert row_multiset(
        jobs.exact_dedup(spark, small_data)
    ) == brute_force.exact_duplicate_groups(rows)


def test_jaccard_join(spark, small_data, rows):
    assert row_multiset(
        jobs.jaccard_join(spark, small_data)
    ) == brute_force.near_duplicate_groups(rows, 3, 90)


def test_minhash_dedup(spark, small_data, rows):
    groups = brute_force.near_duplicate_groups(rows, 3, 85)
    assert row_multiset(jobs.minhash_dedup(spark, small_data)) == Counter(
        (*g, g[0] == g[2]) for g in groups
    )


def test_periodic_runs(spark, small_data, rows):
    expected = (
        brute_force.audit_repeated_runs(doc_id, re.findall(r"[^ \t-\r]+", text))
        for doc_id, text in rows
    )
    assert row_multiset(jobs.periodic_runs(spark, small_data)) == Counter(expected)


def test_token_alignment(spark, small_data, rows, both_tokenizers):
    assert row_multiset(jobs.token_alignment(spark, small_data)) == Counter(
        (*metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *metrics, groups in brute_force.score_alignments(rows, *both_tokenizers)
    )


def test_decontamination(spark, small_data, rows):
    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(item_ids).encode()).hexdigest()

    benchmark_items = jobs.read(spark, small_data, "benchmark").collect()
    assert row_multiset(jobs.decontamination(spark, small_data)) == Counter(
        (doc_id, n, len(hits), len(item_ids), hash_item_ids(item_ids), bool(hits))
        for doc_id, n, hits, item_ids in brute_force.find_benchmark_hits(
            rows, benchmark_items, 10
        )
    )


def test_best_fit_packing(spark, small_data, rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    pieces = jobs.best_fit_packing(spark, small_data).collect()
    for piece in pieces:
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_ids, "<u4"))
    lengths = [piece.length for piece in pieces]
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    n_sequences = brute_force.count_sequences(pieces, 2048)
    assert n_sequences <= brute_force.sequential_best_fit(lengths, 2048)


def test_url_filter(spark, small_data):
    vocabulary = Vocabulary()
    weights = {**vocabulary.soft, **dict.fromkeys(vocabulary.strict)}
    assert row_multiset(jobs.url_filter(spark, small_data)) == Counter(
        (
            page_id,
            *brute_force.classify_url(
                url, jobs.SITE_RULES, weights, vocabulary.soft_limit
            ),
        )
        for page_id, url in jobs.read(spark, small_data, "pages")
        .select("page_id", "url")
        .collect()
    )


def test_pseudonyms_depend_on_configured_key(
    spark, small_data, rows, configure, caplog
):
    def run_job():
        return row_multiset(
            jobs.pii_pseudonyms(spark, small_data), "doc_id", "text", "n_replaced"
        )

    default_result = run_job()
    assert all(
        ((doc_id, text) in rows) == (n_replaced == 0)
        for doc_id, text, n_replaced in default_result
    )
    assert not any(re.search(r"\) 555-", text) for _, text, _ in default_result)
    assert run_job() == default_result
    configure({jobs.PSEUDONYM_SECRET_CONF: "a key made up for this test"})
    assert run_job() == run_job() != default_result
    assert caplog.text.count("will not link across deliveries") == 2


def test_language_id_accuracy_on_held_out_data(spark, medium_data):
    labels_df = jobs.read(spark, medium_data, "documents")
    held_out_df = (
        jobs.language_id(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_toxicity_error_rates_on_held_out_data(spark, medium_data):
    labels_df = jobs.read(spark, medium_data, "labels")
    held_out_df = (
        jobs.toxicity(spark, medium_data).filter("held_out").join(labels_df, "doc_id")
    )
    confusion = row_multiset(held_out_df, "toxic", "predicted")
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_each_filter_stage_removes_only_its_target_rows(spark, medium_data):
    rng = random.Random(0)
    clean_texts = [" ".join(random_words(rng, 300, "xzkw")) for _ in range(3)]
    benchmark_text = jobs.read(spark, medium_data, "benchmark").first().text
    valid_rows = [
        (1, clean_texts[0]),
        (2, None),
        (None, clean_texts[1]),
        (4, " ".join(random_words(rng, 30_000, "xzkw"))),
    ]
    dropped_by_stage = {
        "toxicity": [(5, "you stupid idiot, worthless moron and pathetic loser")],
        "exact_dedup": [(6, clean_texts[0].replace(" ", "\n")), (7, ""), valid_rows[0]],
        "jaccard_join": [(8, f"New {clean_texts[0]} end")],
        "decontamination": [(9, f"{clean_texts[2]} {benchmark_text}")],
    }
    remaining = Counter(
        valid_rows + [row for rows in dropped_by_stage.values() for row in rows]
    )
    docs_df = documents(spark, remaining.elements())
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        result = stage(spark, docs_df, medium_data)
        remaining -= Counter(dropped_by_stage[name])
        assert (
            row_multiset(result, "doc_id", "text") == remaining
            and result.dtypes == docs_df.dtypes
        )
        assert_extra_columns_preserved(result)
        docs_df = documents(spark, remaining.elements())
    assert set(row_multiset(pack_stage(spark, docs_df, medium_data), "doc_id")) == {
        row[:1] for row in valid_rows
    }


def test_every_stage_handles_empty_table(spark, small_data):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), small_data).collect() == []


def test_pipeline_packs_most_documents_without_duplicates(spark, small_data, rows):
    pieces = corpus_pipeline.run(spark, small_data).collect()
    brute_force.count_sequences(pieces, 2048)
    packed_rows = [row for row in rows if row[0] in {piece.doc_id for piece in pieces}]
    assert 0.6 * len(rows) < len(packed_rows) < len(rows)
    assert all(
        doc_id == group_id
        for doc_id, _, group_id in brute_force.near_duplicate_groups(packed_rows, 5, 80)
    )


def test_written_sequences_decode_to_retained_documents(
    spark, small_data, rows, tokenizer_file, tmp_path
):
    corpus_pipeline.write_sequences(spark, small_data, f"{tmp_path}/sequences")
    ids_by_piece, ids_by_doc = {}, defaultdict(list)
    for sequence in spark.read.parquet(f"{tmp_path}/sequences").collect():
        split_offsets = [doc.offset for doc in sequence.documents[1:]]
        id_chunks = np.split(np.frombuffer(sequence.ids, "<u4"), split_offsets)
        ids_by_piece |= {
            (doc.doc_id, doc.piece): ids
            for doc, ids in zip(sequence.documents, id_chunks)
        }
    for doc_id, piece in sorted(ids_by_piece):
        ids_by_doc[doc_id] += ids_by_piece[doc_id, piece].tolist()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert {
        (doc_id, tokenizer.decode(ids[:-1])) for doc_id, ids in ids_by_doc.items()
    } < set(rows)
    assert len(ids_by_doc) > 0.6 * len(rows) and {
        ids[-1] for ids in ids_by_doc.values()
    } == {jobs.END_ID}
