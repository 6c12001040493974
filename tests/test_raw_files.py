"""Loading export files: exact round trips, odd texts, and loads that must fail."""

import os

import pytest

from ledgerline.jobs import marts, social
from ledgerline.jobs.files import raw_files_load
from ledgerline.session import run_dir
from ledgerline.sources import raw_files
from ledgerline.sources.tables import MARTS_RAW, read_table
from tests.helpers import assert_same_rows

HEADER = "customer_id,first_name,last_name,email,phone,signup_date,city"
# invented rows: quoted commas, quotes and line breaks, outer spaces, missing and empty values
CUSTOMERS = ('1,"Ann, ""Annie""","Two\r\nlines",a@x.example,  555 ,2026-01-02,"line\nbreak\n"\n'
             '2,,"",İpek@x.example,"\t",,"a\r\nb"\n')


def write(folder, name, text):
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/part-0.txt", "w", newline="", encoding="utf-8") as file:
        file.write(text)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_texts_survive(spark, tmp_path, ending):
    rows = CUSTOMERS if ending == "\n" else CUSTOMERS.replace('\n"\n', '\n"\r\n').replace('b"\n', 'b"\r\n')
    write(tmp_path, "raw_customers.csv", HEADER + ending + rows)
    got = raw_files.read_raw_file(spark, str(tmp_path), "raw_customers").orderBy("customer_id").collect()
    quoted = "\n" if ending == "\r\n" else "\r\n"  # such files can't tell their endings from CRLF in a text
    assert [tuple(r)[:5] + (r["city"],) for r in got] == [
        (1, 'Ann, "Annie"', f"Two{quoted}lines", "a@x.example", "  555 ", "line\nbreak\n"),
        (2, None, None, "İpek@x.example", "\t", f"a{quoted}b")]


def test_rare_fields_survive(spark, tmp_path):
    write(tmp_path, "raw_tweets.json", '{"id_str":"1"}\n{}\n{"id_str":"2","withheld_in_countries":["DE"],'
                                       '"user":{"id_str":"7"},"text":"a\\nb c"}\n')
    got = raw_files.read_raw_file(spark, str(tmp_path), "raw_tweets").collect()
    assert sorted((r["id_str"] or "", r["text"], r["withheld_in_countries"]) for r in got) == [
        ("", None, None), ("1", None, None), ("2", "a\nb c", ["DE"])]


@pytest.mark.parametrize("text", [
    HEADER + "\n1,Ann,Lee,a@x.example,555,2026-01-02,Oslo\nx2,Bo,Lee,b@x.example,555,2026-01-02,Oslo\n",
    HEADER + "\n1,Ann,Lee,a@x.example,555,2026-01-02\n",
    HEADER.replace("city", "town") + "\n1,Ann,Lee,a@x.example,555,2026-01-02,Oslo\n"])
def test_unreadable_file_replaces_nothing(spark, tmp_path, text):
    files, tables = f"{tmp_path}/files", f"{tmp_path}/tables"
    write(files, "raw_customers.csv", HEADER + "\n7,Old,Row,,,,\n")
    write(files, "raw_tweets.json", '{"id_str":"1"}\n')
    names = ("raw_tweets", "raw_customers")
    raw_files.load_raw_files(spark, files, tables, names)
    write(files, "raw_tweets.json", '{"id_str":"2"}\n')
    write(files, "raw_customers.csv", text)
    with pytest.raises(Exception):
        raw_files.load_raw_files(spark, files, tables, names)
    assert [r["customer_id"] for r in read_table(spark, tables, "raw_customers").collect()] == [7]
    assert [r["id_str"] for r in read_table(spark, tables, "raw_tweets").collect()] == ["1"]


def test_loaded_tables_are_a_root_for_jobs(spark, sf001):
    """The given tables, exported and loaded, are the same tables but for empty texts."""
    base = run_dir(spark, "test-exports")
    read_table(spark, sf001, "raw_tweets").write.json(f"{base}/files/raw_tweets.json")
    for name in MARTS_RAW:
        table = read_table(spark, sf001, name)
        (table.selectExpr(*[f"CAST({c} AS string) AS {c}" for c in table.columns]).write
         .options(header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
         .csv(f"{base}/files/{name}.csv"))
    profile = raw_files_load(spark, f"{base}/files", f"{base}/tables").collect()
    assert {(r["table_name"], r["distinct_values"]) for r in profile if r["column_name"] == "entities"} == {("raw_tweets", None)}
    for name in raw_files.ARRIVING:
        expected = read_table(spark, sf001, name)
        if name != "raw_tweets":
            expected = expected.replace("", None)
        assert_same_rows([tuple(r) for r in read_table(spark, f"{base}/tables", name).collect()],
                         [tuple(r) for r in expected.collect()])
    assert marts.daily_leaders(spark, f"{base}/tables").collect() == marts.daily_leaders(spark, sf001).collect()
    again = social.social_ingest(spark, None, capture=f"{base}/files/raw_tweets.json").collect()
    assert again == social.social_ingest(spark, f"{base}/tables").collect()
