"""Reading and writing raw tables: text through CSV, and streams of single files and folders."""

from __future__ import annotations

from spendcast.sources.tables import export_csv, read_table, scan_csv
from spendcast.streaming import jobs


def test_csv_keeps_quotes_commas_and_line_breaks(spark, scratch):
    texts = ['say "hi", then go', "two\nlines", " blank ends ", 'end"', "plain"]
    export_csv(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int"), f"{scratch}/csv")
    back = scan_csv(spark, f"{scratch}/csv").orderBy("n").collect()
    assert [r.text for r in back] == texts


def test_panel_stream_reads_a_folder_like_a_file(spark, sf001, scratch):
    read_table(spark, sf001, "invoice_lines").repartition(3).write.parquet(f"{scratch}/in/invoice_lines.parquet")
    from_file = jobs.stream_monthly_spend(spark, sf001, f"{scratch}/a").collect()
    from_folder = jobs.stream_monthly_spend(spark, f"{scratch}/in", f"{scratch}/b").collect()
    assert from_file and sorted(from_folder) == sorted(from_file)
