"""End-to-end pipeline test that validates each stage's output against its input."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline
from millwatch.llm import jobs
from tests.compare import assert_same_rows
from tests.llm.corpora import split_words
from tests.llm.test_packing import assert_packed
from tests.llm.test_simhash import first_id, group_near_duplicates


def remove_duplicate_lines(docs) -> list[tuple]:
    first_doc_ids, cleaned = {}, []
    for doc in sorted(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)):
        lines = doc.text.split("\n")
        keys = [
            re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))
            for line in lines
        ]
        keep_mask = [
            len(key) < 10 or first_doc_ids.setdefault(key, doc.doc_id) == doc.doc_id
            for key in keys
        ]
        text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        cleaned.append(
            (
                doc.doc_id,
                text,
                *doc[2:4],
                doc.n_chars if all(keep_mask) else len(text),
                *doc[5:],
            )
        )
    return cleaned


def test_each_stage_transforms_previous_stage_output(
    spark, corpus, monkeypatch, tmp_path
):
    stage_inputs = []

    def capture_input(stage):
        def run_stage(spark, docs, sf_dir):
            assert docs.dtypes == jobs.read_corpus_table(spark, sf_dir).dtypes
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, corpus.dir, str(tmp_path)).collect()
    assert_same_rows(corpus_pipeline.run(spark, corpus.dir, str(tmp_path)), pieces)
    raw, language_filtered, line_deduped, doc_deduped, mixed = stage_inputs

    valid_docs = Counter(
        doc for doc in raw if doc.lang and len(split_words(doc.text)) > 10
    )
    assert (
        valid_docs
        <= Counter(language_filtered)
        <= Counter(doc for doc in raw if any(map(str.isalpha, doc.text or "")))
    )
    assert_same_rows(line_deduped, remove_duplicate_lines(language_filtered))
    assert set(doc_deduped) <= set(line_deduped)
    assert Counter(doc.doc_id for doc in doc_deduped) == Counter(
        map(first_id, group_near_duplicates(line_deduped))
    )
    assert Counter(mixed) <= Counter(doc_deduped * 2)
    word_counts = [len(split_words(doc.text)) for doc in doc_deduped]
    assert abs(
        sum(len(split_words(doc.text)) for doc in mixed) - 1.5 * sum(word_counts)
    ) <= max(word_counts, default=0)
    assert_packed(pieces, mixed)
