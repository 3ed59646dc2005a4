"""Rows that lack a doc_id or share one are kept or removed by their own texts."""

from __future__ import annotations

from corpus_pipeline import cut_repeated_passages, drop_contaminated, drop_near_duplicates


def _rows(table):
    return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)


def test_contaminated_rows_take_no_others_along(spark, documents, sentence, tmp_path):
    spark.createDataFrame([(1, sentence(1, 20))], "item_id int, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    clean = [(None, sentence(2, 50)), (None, sentence(3, 50)), (4, sentence(4, 50)), (5, sentence(5, 50))]
    leaked = [(None, f"{sentence(6, 30)} {sentence(1, 20)}"), (4, f"{sentence(7, 30)} {sentence(1, 20)}")]
    assert _rows(drop_contaminated(spark, documents(clean + leaked), str(tmp_path))) == sorted(clean, key=str)


def test_copies_are_removed_row_by_row(spark, documents, sentence):
    first, second, third = (sentence(seed, 60) for seed in (11, 12, 13))
    rows = [(1, first), (2, second), (2, first), (2, third), (None, third), (None, sentence(14, 60))]
    kept = [(1, first), (2, second), (2, third), (None, sentence(14, 60))]
    assert _rows(drop_near_duplicates(spark, documents(rows), "")) == sorted(kept, key=str)


def test_passages_are_cut_only_where_they_stand(spark, documents, sentence):
    passage, texts = sentence(20, 35) + ".", [sentence(seed, 30) + "." for seed in (21, 22, 23)]
    rows = [(1, f"{texts[0]} {passage}"), (2, f"{texts[1]} {passage}"), (2, f"{texts[2]} {texts[2][::-1]}")]
    cut = [rows[0], (2, f"{texts[1]} "), rows[2]]
    assert _rows(cut_repeated_passages(spark, documents(rows), "")) == sorted(cut, key=str)
