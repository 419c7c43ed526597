"""Test that small stages launch few tasks and that collected samples are not copied."""

import pyarrow as pa

from starlex.llm.jaccard_join import jaccard_join
from starlex.llm.language import _extract_ngram_bags, fit_language_model
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    create_numbered_documents,
    generate_text,
)
from tests.support import new_session
from tests.usage import usage_of


def test_stages_without_text_do_not_launch_a_task_per_shuffle_partition(spark):
    num_partitions = 20 * spark.sparkContext.defaultParallelism
    conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    words = generate_text(1, 200).split()
    overlapping_texts = [" ".join(words[n : n + 100]) for n in range(0, 60, 6)]
    docs = create_numbered_documents(new_session(spark, conf), overlapping_texts)
    with usage_of(spark) as usage:
        rows = jaccard_join(docs, target_recall=0.9).collect()
    assert sorted(rows) == [(n, 0, 1 if n in (0, 9) else 2) for n in range(10)]
    assert usage.tasks < 10 * num_partitions


def test_language_training_sample_is_not_copied(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 100)
    ]
    sample_bytes = sum(
        bags.nbytes for bags in _extract_ngram_bags(pa.array([row[1] for row in rows]))
    )
    docs = documents(spark, rows)
    pool = pa.default_memory_pool()
    baseline_bytes = pool.total_bytes_allocated()
    assert fit_language_model(docs, steps=100).languages == tuple(sorted(SYLLABLES))
    assert pool.total_bytes_allocated() - baseline_bytes < sample_bytes / 2
