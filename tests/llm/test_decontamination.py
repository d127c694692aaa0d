from random import Random

from haulscope.llm import decontamination
from haulscope.llm.decontamination import compute_benchmark_overlap
from haulscope.llm.queries import benchmark_contamination
from tests.llm.brute_force import compute_contamination
from tests.llm.corpora import make_documents_df, generate_random_text, write_corpus
from tests.support import make_df, read_source_rows, to_tuples

ITEMS_SCHEMA = "item_id long, text string"


def test_contamination_matches_brute_force(spark, corpus):
    folder, texts = corpus
    items = to_tuples(read_source_rows(folder, "benchmark"), "item_id", "text")
    assert sorted(
        to_tuples(benchmark_contamination(spark, folder))
    ) == compute_contamination(texts, items)


def test_handles_varying_item_lengths_with_small_vocabulary(cluster_like, tmp_path):
    rng = Random(5)
    texts = {
        i: generate_random_text(rng, rng.randrange(80), 2 + i % 3) for i in range(80)
    }
    items = [(i, " ".join(texts[i].split()[-(i % 16 + 3) :])) for i in range(40)]
    items += [(100, "O"), (101, "i, i")]
    rows = [(doc_id, text, None, None) for doc_id, text in texts.items()]
    folder = write_corpus(tmp_path, documents=rows, benchmark=items)
    result_df = benchmark_contamination(cluster_like, folder)
    assert sorted(to_tuples(result_df)) == compute_contamination(texts, items)


def test_five_percent_threshold_is_inclusive_and_partial_containment_is_configurable(
    spark,
):
    item = "a b c d e f g h i j k l m"
    texts = {1: item + " x" * 247, 2: item + " x" * 248, 3: item.replace("g", "x")}
    texts[4] = texts[3].replace("a", "x")
    documents_df = make_documents_df(spark, texts)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(7, item)])
    overlap_df = compute_benchmark_overlap(
        documents_df, benchmark_df, contained_percent=70
    )
    assert sorted(to_tuples(overlap_df)) == [
        (1, 260, 13, ["7"], True),
        (2, 261, 13, ["7"], False),
        (3, 13, 13, ["7"], True),
        (4, 13, 0, [], False),
    ]


def test_instruction_shared_by_all_items_does_not_explode_join(spark, monkeypatch):
    rng = Random(6)
    join_row_counts = []
    original_attach = decontamination.attach
    instruction = generate_random_text(rng, 40)
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(i, f"{instruction} q{i} {generate_random_text(rng, 9)}") for i in range(200)],
    )
    texts = {
        doc_id: f"{generate_random_text(rng, 20)} {instruction} {instruction}"
        for doc_id in range(50)
    }

    def attach_spy(*args, **kwargs):
        join_row_counts.append((joined_df := original_attach(*args, **kwargs)).count())
        return joined_df

    monkeypatch.setattr(decontamination, "attach", attach_spy)
    overlap_df = compute_benchmark_overlap(
        make_documents_df(spark, texts), benchmark_df
    )
    assert set(to_tuples(overlap_df.selectExpr("n_hit", "size(item_ids)"))) == {
        (80, 200)
    }
    assert max(join_row_counts) < 3 * 50 * 200


def test_empty_benchmark_yields_no_matches(spark):
    overlap_df = compute_benchmark_overlap(
        make_documents_df(spark, {1: "some text"}), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert to_tuples(overlap_df) == [(1, 2, 0, [], False)]
