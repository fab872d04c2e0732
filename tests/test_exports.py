import csv
import datetime as dt
import io
import os
import unicodedata
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablero.plans import surveys as sv
from tablero.sources import survey_exports as se


def _fold(text):
    text = unicodedata.normalize("NFKD", text or "")
    return "".join(c for c in text if ord(c) < 128).lower().strip()


def _klass(text):
    t = _fold(text)
    if "nem" in t:
        return "N"
    if "dificil" in t or "dificl" in t:
        return "D"
    if "facil" in t or "facl" in t:
        return "F"
    return None


def _brute_force(root):
    newest = {}
    for r in pq.read_table(f"{root}/survey_exports.parquet").to_pylist():
        with zipfile.ZipFile(io.BytesIO(r["archive"])) as zf:
            text = zf.read(zf.namelist()[0]).decode("utf-8-sig")
        rows = list(csv.reader(io.StringIO(text, newline="")))
        for i, row in enumerate(rows[3:]):
            if not row:
                continue
            rec = dict(zip(rows[0], row + [""] * (len(rows[0]) - len(row))))
            key = (r["survey"], rec["ResponseId"])
            rank = (r["exported_at"], r["file_id"], i)
            if key not in newest or newest[key][0] < rank:
                newest[key] = (rank, rec)
    counts = defaultdict(lambda: defaultdict(int))
    for (survey, _), (_, rec) in newest.items():
        if rec["Finished"].lower() not in ("verdadero", "true", "1"):
            continue
        if rec["Status"].lower() in ("vista previa de encuesta", "survey preview"):
            continue
        try:
            ts = dt.datetime.strptime(rec["StartDate"], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if len(rec["StartDate"]) != 19:
            continue
        k = _klass(rec["Q1"])
        if k:
            counts[(survey, ts.strftime("%Y-%m"))][k] += 1
    out = {}
    for key, c in counts.items():
        n = sum(c.values())

        def share(x):
            if not c[x]:
                return None
            return float((Decimal(c[x]) * 100 / Decimal(n)).quantize(Decimal("0.1"), ROUND_HALF_EVEN))
        out[key] = (share("F"), share("N"), share("D"), n)
    return out


def test_export_effort_matches_brute_force(spark, root, tmp_path):
    got = {(r.survey, r.mes): (r.facil_pct, r.neutro_pct, r.dificil_pct, r.respuestas)
           for r in sv.export_ces_monthly_job(spark, root, str(tmp_path / "store")).collect()}
    assert got == _brute_force(root)


def test_merge_keeps_one_row_per_response(spark, root, tmp_path):
    merged = sv.survey_response_merge_job(spark, root, str(tmp_path / "store"))
    assert merged.count() == merged.select("survey", "response_id").distinct().count()


def test_csv_folder_round_trip(spark, root, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    for r in pq.read_table(f"{root}/survey_exports.parquet").to_pylist():
        with zipfile.ZipFile(io.BytesIO(r["archive"])) as zf:
            (folder / f"{r['file_id']}.csv").write_bytes(zf.read(zf.namelist()[0]))
    exports = spark.read.parquet(f"{root}/survey_exports.parquet")
    from_zip = se.read_export_archives(exports).select("cells").collect()
    from_csv = se.read_export_folder(spark, str(folder), "any").select("cells").collect()
    assert sorted(map(str, from_zip)) == sorted(map(str, from_csv))


def test_header_only_and_short_records():
    # Made-up export text: header records, a quoted multi-line cell, a short row.
    text = ('StartDate,Status,Finished,Q1,Q2\r\nStart,Type,Fin,Q one,Q two\r\n'
            '"{""ImportId"":""a""}",b,c,d,e\r\n'
            '2026-03-02 10:00:00,IP Address,True,"Fácil, sim","a\nb"\r\n'
            '2026-03-03 10:00:00,IP Address,1\r\n')
    records = se.csv_records(text)
    assert records[0]["Q2"] == "a\nb" and records[0]["Q1"] == "Fácil, sim"
    assert records[1]["Q1"] == "" and records[1]["Q2"] == ""
    assert se.csv_records(text.split("2026")[0]) == []


def test_export_records_match_brute_force(spark, root):
    want = []
    for r in pq.read_table(f"{root}/survey_exports.parquet").to_pylist():
        with zipfile.ZipFile(io.BytesIO(r["archive"])) as zf:
            text = zf.read(zf.namelist()[0]).decode("utf-8-sig")
        for i, rec in enumerate(se.csv_records(text)):
            want.append((r["file_id"], i, rec.get("ResponseId"), rec.get("Q1"), rec.get("Q3")))
    got = [(r.file_id, r.record_no, r.ResponseId, r.Q1, r.Q3)
           for r in sv.survey_export_records_job(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_cells_of_any_length(spark):
    out = io.StringIO()
    csv.writer(out).writerows([["ResponseId", "Q1"], ["q", "q"], ["{}", "{}"], ["r1", "x" * 200_000]])
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("a.csv", out.getvalue())
    df = spark.createDataFrame([(1, "fees", None, bytearray(packed.getvalue()))],
                               "file_id long, survey string, exported_at timestamp_ntz, archive binary")
    assert [len(r.cells["Q1"]) for r in se.read_export_archives(df).collect()] == [200_000]


def test_known_archives_are_not_decoded_again(spark, root, tmp_path):
    exports = spark.read.parquet(f"{root}/survey_exports.parquet")
    store = str(tmp_path / "store")
    old = exports.filter(F.col("file_id") % 2 == 0)
    assert se.stored_records(old, store).count() == se.read_export_archives(old).count()
    want = se.read_export_archives(exports).count()
    assert se.stored_records(exports, store).count() == want
    runs = os.listdir(store)
    assert se.stored_records(exports, store).count() == want
    assert os.listdir(store) == runs and len(runs) == 2
    # What is no longer exported does not count.
    assert se.stored_records(old, store).count() == se.read_export_archives(old).count()


@pytest.mark.parametrize("first, last, questions", [
    (dt.date(2026, 3, 1), dt.date(2026, 3, 31), None),
    (dt.date(2025, 3, 5), dt.date(2025, 4, 2), ["Q1", "Q3"])])
def test_export_range_matches_brute_force(spark, root, first, last, questions):
    newest = {}
    for r in pq.read_table(f"{root}/survey_exports.parquet").to_pylist():
        if r["range_end"] < first or r["range_start"] > last:
            continue
        with zipfile.ZipFile(io.BytesIO(r["archive"])) as zf:
            text = zf.read(zf.namelist()[0]).decode("utf-8-sig")
        for i, rec in enumerate(se.csv_records(text)):
            key, rank = (r["survey"], rec["ResponseId"]), (r["exported_at"], r["file_id"], i)
            if rec["ResponseId"].strip() and (key not in newest or newest[key][0] < rank):
                newest[key] = (rank, rec)
    want = []
    for (survey, response), ((_, file_id, _), rec) in newest.items():
        try:
            start = dt.datetime.strptime(rec["StartDate"], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if first <= start.date() <= last:
            want += [(survey, response, c, v or None, start, file_id) for c, v in rec.items()
                     if c.startswith("Q") and (questions is None or c in questions)]
    exports = spark.read.parquet(f"{root}/survey_exports.parquet")
    got = [tuple(r) for r in sv.survey_export_range(exports, first, last, questions).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_archives_outside_the_range_stay_closed(spark):
    day = dt.date(2026, 1, 1)
    broken = spark.createDataFrame(
        [(1, "fees", day, day, None, bytearray(b"no zip"))],
        "file_id long, survey string, range_start date, range_end date, exported_at timestamp_ntz, archive binary")
    assert sv.survey_export_range(broken, dt.date(2026, 3, 1), dt.date(2026, 3, 31)).collect() == []


def _archive(rows):
    out, packed = io.StringIO(), io.BytesIO()
    csv.writer(out).writerows(rows)
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("a.csv", out.getvalue())
    return bytearray(packed.getvalue())


def test_every_question_column_survives(spark):
    # Export made up for this test, with questions that no other survey has.
    names = ["ResponseId", "StartDate", "Q1", "Q4", "Q17_3_TEXT", "Finished"]
    day = dt.date(2026, 3, 1)
    exports = spark.createDataFrame(
        [(1, "new", day, day, dt.datetime(2026, 3, 2), _archive(
            [names, names, names, ["r1", "2026-03-01 10:00:00", "a", "b", "", "1"], ["r2", "2026-03-01 11:00:00", "c"]]))],
        "file_id long, survey string, range_start date, range_end date, exported_at timestamp_ntz, archive binary")
    found = sv.survey_export_range(exports, day, day).collect()
    assert {(r.response_id, r.pregunta, r.respuesta) for r in found} == {
        ("r1", "Q1", "a"), ("r1", "Q4", "b"), ("r1", "Q17_3_TEXT", None),
        ("r2", "Q1", "c"), ("r2", "Q4", None), ("r2", "Q17_3_TEXT", None)}
    grid = sv.survey_grid(se.read_export_archives(exports)).collect()
    assert {r.registro for r in grid} == {1} and {r.columna: r.valor for r in grid}["Q4"] == "b"


def test_a_file_is_tested_only_for_the_columns_it_has(spark):
    # Exports made up for this test.
    rows = [["r1", "True", "Survey Preview"], ["r2", "False", "IP Address"], ["r3", "VERDADERO", "IP Address"]]
    names = ["ResponseId", "Finished", "Status"]
    files = [(i, "s", None, _archive([[r[c] for c in kept] for r in [names, names, names, *rows]]))
             for i, kept in enumerate([(0, 1, 2), (0, 1), (0, 2), (0,)])]
    exports = spark.createDataFrame(files, "file_id long, survey string, exported_at timestamp_ntz, archive binary")
    grid = sv.survey_grid(se.read_export_archives(exports)).filter("columna = 'ResponseId'").collect()
    kept = [sorted(r.valor for r in grid if r.file_id == i) for i in range(4)]
    assert kept == [["r3"], ["r1", "r3"], ["r2", "r3"], ["r1", "r2", "r3"]]


def test_valid_responses_without_a_status_column(spark):
    rows = spark.createDataFrame([("a", "1", "2026-03-01 10:00:00"), ("b", "0", "2026-03-01 10:00:00")],
                                 "response_id string, finished string, start_date string")
    assert [r.response_id for r in sv.valid_responses(rows).collect()] == ["a"]
    assert sv.valid_responses(rows.drop("finished")).count() == 2
