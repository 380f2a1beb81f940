"""Readers of the CSV and JSON export formats, on small files the tests write."""

from __future__ import annotations

import json
import os
import tempfile

from cardwatch.sources import files


def _folder():
    return tempfile.mkdtemp(prefix="run-files-", dir="/tmp")


def test_csv_export_binds_by_name_and_keeps_quoted_commas(spark):
    folder = _folder()
    path = os.path.join(folder, "users.csv")
    # Made-up cardholders; the columns are deliberately out of declared order.
    with open(path, "w", encoding="utf-8") as f:
        f.write('address,id,current_age,birth_year,birth_month,gender,per_capita_income,yearly_income,total_debt\n')
        f.write('"12 ""Elm"" Road, Apt 4",7,40,1984,3,Female,"$23,418","$48,000",$0\n')
        f.write('Çedar Way ,8,51,1973,12,Male,$1,$2,NA\n')
    rows = {r.id: r for r in files.read_csv_export(spark, path, "cardholders", null_tokens=["", "NA"]).collect()}
    assert rows[7].address == '12 "Elm" Road, Apt 4'
    assert rows[7].per_capita_income == "$23,418" and rows[7].birth_month == 3
    assert rows[8].address == "Çedar Way " and rows[8].total_debt is None


def test_label_object_round_trip(spark):
    folder = _folder()
    labels = {"10": "Yes", "2": "No", "3": "yes", "44": " No", "5": ""}
    with open(os.path.join(folder, "labels.json"), "w", encoding="utf-8") as f:
        json.dump({"target": {**labels, "6": None}}, f, indent=1)
    got = {r.transaction_id: r.fraud_label for r in files.read_label_object(spark, folder).collect()}
    assert got == {**labels, "6": None}


def test_label_texts_with_commas_quotes_and_accents(spark):
    folder = _folder()
    # Made-up labels, to show that no text is lost or left encoded.
    labels = {"1": "Yes, confirmed", "2": 'a"b', "3": "café", "4": "}}", "5": None, "6": None, "7": "back\\slash\\", "8": "No}",
              "9": 'a",b', "10": ",", "11": '","', "12": '\\",', "13": ',"x": "', "14": '"', "15": "",  '",16': "key", "17": "line\nbreak"}
    for indent in (None, 2):
        with open(os.path.join(folder, "labels.json"), "w", encoding="utf-8") as f:
            json.dump({"target": labels}, f, indent=indent)
        assert {r.transaction_id: r.fraud_label for r in files.read_label_object(spark, folder).collect()} == labels
    with open(os.path.join(folder, "labels.json"), "w", encoding="utf-8") as f:
        json.dump({"target": {}}, f)
    assert files.read_label_object(spark, folder).count() == 0


def test_one_label_object_is_read_by_several_tasks(spark):
    path = os.path.join(_folder(), "labels.json")
    # Made-up label texts, in which quotes and commas mislead at every cut.
    texts = ['a",b', ",", '\\",', None, "No", '",' * 40]
    labels = {str(i): texts[i % 6] for i in range(6000)}
    with open(path, "w", encoding="utf-8") as f:
        json.dump({"target": labels}, f)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert spark.read.option("lineSep", '",').text(path).rdd.getNumPartitions() > 5
        assert {r.transaction_id: r.fraud_label for r in files.read_label_object(spark, path).collect()} == labels
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_one_large_csv_file_is_read_by_several_tasks(spark):
    path = os.path.join(_folder(), "codes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("code,description\n" + "".join(f'{i},"made-up, {i}"\n' for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        rows = files.read_csv_export(spark, path, "mcc_codes")
        assert rows.rdd.getNumPartitions() > 1 and rows.distinct().count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lookup_object(spark):
    folder = _folder()
    with open(os.path.join(folder, "mcc.json"), "w", encoding="utf-8") as f:
        json.dump({"5411": "Grocery Stores, Supermarkets", "0742": "Veterinary"}, f)
    got = {r.code: r.description for r in files.read_lookup_object(spark, folder).collect()}
    assert got == {"5411": "Grocery Stores, Supermarkets", "0742": "Veterinary"}
