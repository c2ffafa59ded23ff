import corpus_pipeline
from sitelink.llm.queries import read_corpus_table
from sitelink.operators.scratch import materialize
from tests.helpers import make_df, read_table, tuples
from tests.llm.corpora import DOCUMENTS_SCHEMA, with_conflicting_columns, write_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_takes_effect(spark, datasets, tmp_path):
    source_docs, labels = (
        read_table(datasets / "sf0.01", name) for name in ("documents", "labels")
    )
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"]}
    long_text = max(
        (doc["text"] for doc in source_docs if doc["doc_id"] in high_quality_ids),
        key=len,
    )
    # The spam and password are synthetic.
    injected_texts = {
        5001: "BUY!! NOW!! " * 200,
        5002: None,
        5003: long_text.replace("\n", " \n", 1),
        5004: long_text + " The end.",
        5005: " ".join(reversed(long_text.split(" "))) + " password = swordfish1",
    }
    rows = [
        *source_docs,
        source_docs[1],
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()),
    ]
    write_table(tmp_path, "labels", LABELS_SCHEMA, labels)
    data_dir = write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)

    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    expected_dtypes = docs.dtypes
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        texts = dict(tuples(docs.select("doc_id", "text")))
        retained_ids_by_stage.append(sorted(texts.keys() & injected_texts.keys()))
    assert retained_ids_by_stage == [[5003, 5004, 5005], [5004, 5005], [5005], [5005]]
    assert (
        texts[5005].endswith(" [SECRET]")
        and docs.filter("n_chars != length(text)").isEmpty()
    )
    assert docs.count() == len(texts) > 0.7 * len(source_docs)
    assert {
        doc_id
        for (doc_id,) in tuples(corpus_pipeline.run(spark, data_dir).select("doc_id"))
    } == texts.keys()


def test_empty_tables(spark, tmp_path):
    write_table(tmp_path, "labels", LABELS_SCHEMA, [])
    assert (
        corpus_pipeline.run(
            spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
        ).collect()
        == []
    )


def test_quality_stage_drops_toxic_documents_given_toxicity_labels(spark, datasets):
    data_dir = str(datasets / "sf0.01")
    source_docs, labels = (
        read_table(data_dir, name) for name in ("documents", "labels")
    )
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    clean_prefix = max(
        (doc["text"] for doc in source_docs if doc["doc_id"] in clean_ids), key=len
    )[:600]
    # Synthetic toxic text.
    injected_docs = [
        (5001, clean_prefix),
        (
            5002,
            clean_prefix
            + " You pathetic idiot, you worthless moron, you stupid clown.",
        ),
    ]
    injected_docs = make_df(spark, "doc_id long, text string", injected_docs)
    docs = read_corpus_table(spark, data_dir, "documents").unionByName(
        injected_docs, allowMissingColumns=True
    )
    retained_ids = {
        doc_id
        for (doc_id,) in tuples(
            corpus_pipeline.filter_quality(spark, docs, data_dir).select("doc_id")
        )
    }
    assert retained_ids & {5001, 5002} == {5001} and len(
        retained_ids & clean_ids
    ) > 0.99 * len(clean_ids)
