"""Landing areas with files of any name, type and encoding, made up here."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from fundprep.plans import landing
from fundprep.sources.files import NoAcceptedFiles
from fundprep.streaming.landing import landing_audit, run_landing_audit

ROW = ",".join(["{}", '"a, ""b"" _\nsecond line"'] + ["x"] * 116) + "\n"
FILES = {
    "d/plain.csv": ROW.format("1").encode(), "d/_h.csv": ROW.format("2").encode() * 2, "d/.x.csv": ROW.format("3").encode(),
    "_late/a b+%41#.csv": ROW.format("4").encode(), "d/empty.csv": b"", "d/_empty.csv": b"", "d/e.CSV": b"x", "d/none": b"x",
    "d/_latin.csv": "\xe9".encode("latin-1"), "d/bom.csv": b"\xef\xbb\xbfx", "d/wide.csv": "x".encode("utf-16"),
    "d/é.csv": ROW.format("é").encode(), "d/dot.": b"x", "d/nul.csv": b"a\x00",
}
ENCODINGS = {"d/_latin.csv": "other", "d/bom.csv": "utf-8-sig", "d/wide.csv": "utf-16", "d/é.csv": "utf-8", "d/nul.csv": "other"}
TYPES = {"d/e.CSV": "CSV", "d/none": None, "d/dot.": ""}


def land(root, files):
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)


def test_every_file_is_audited_by_type_and_encoding(spark, tmp_path):
    land(tmp_path, FILES)
    types = {r["file_path"]: (r["file_type"], r["size_bytes"]) for r in landing.file_type_audit(spark, str(tmp_path)).collect()}
    assert types == {f: (TYPES.get(f, "csv"), len(c)) for f, c in FILES.items()}
    found = {r["file_path"]: r["encoding"] for r in landing.file_encoding_audit(spark, str(tmp_path)).collect()}
    assert found == {f: ENCODINGS.get(f, "ascii") for f in FILES}


def test_accepted_files_of_any_name_are_loaded(spark, tmp_path):
    land(tmp_path / "in", FILES)
    got = landing.fund_sheet_load(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    records = got.select("file_path", F.col("fields")[0], F.col("fields")[1], F.size("fields"), F.col("_t0").cast("double"))
    text = 'a, "b" _\nsecond line'
    want = {"d/plain.csv": "1", "d/_h.csv": "2", "d/.x.csv": "3", "_late/a b+%41#.csv": "4", "d/é.csv": "é"}
    rows = [(f, code, text, 118, None if code == "é" else float(code)) for f, code in want.items()]
    rows.append(rows[1])
    assert sorted(map(repr, map(tuple, records.collect()))) == sorted(map(repr, rows))


def test_only_hidden_names_or_none_at_all(spark, tmp_path):
    land(tmp_path / "a", {"_h.csv": ROW.format("7").encode()})
    assert landing.csv_gated_ingest(spark, str(tmp_path / "a")).first()["fields"][0] == "7"
    land(tmp_path / "b", {"_h.txt": b"x"})
    with pytest.raises(NoAcceptedFiles):
        landing.csv_gated_ingest(spark, str(tmp_path / "b"))


def test_stream_audits_every_file_once_across_a_restart(spark, tmp_path):
    root, table, checkpoint = (str(tmp_path / x) for x in ("in", "table", "checkpoint"))
    names = sorted(FILES)
    land(root, {f: FILES[f] for f in names[:7]})
    run_landing_audit(spark, root, table, checkpoint)
    land(root, {f: FILES[f] for f in names[7:]})
    run_landing_audit(spark, root, table, checkpoint)
    land(root, {"d/_last.csv": b"", "d/last.csv": b""})
    run_landing_audit(spark, root, table, checkpoint)
    got = landing_audit(spark, table).collect()
    want = {f: ENCODINGS.get(f, "ascii") for f in FILES} | {"d/_last.csv": "ascii", "d/last.csv": "ascii"}
    assert len(got) == len(want) and {r["file_path"]: r["encoding"] for r in got} == want
    assert {r["file_path"] for r in got if r["accepted"]} == {
        f for f, e in want.items() if TYPES.get(f, "csv") == "csv" and e in ("ascii", "utf-8")}


def test_steps_of_the_caller_run_before_the_fund_code(spark, tmp_path):
    cells = lambda code, name, style: ",".join([code, name] + ["x"] * 4 + [style] + [""] * 111) + "\n"
    land(tmp_path / "in", {"a.csv": (cells(" 1'234 ", "ALPHA  etf", "g") + cells("x", "", "?") + cells("5", "ICORE 50", "")).encode()})
    maps = spark.createDataFrame([("style", "g", "Growth"), ("style", None, "None given"), ("size", "?", "no")],
                                 "map_name string, from_value string, to_value string")
    recipe = landing.naming_recipe(maps)
    steps = recipe.steps
    got = landing.fund_sheet_load(spark, str(tmp_path / "in"), str(tmp_path / "out"), [recipe])
    rows = got.select(F.col("fields")[0], "name", "style", F.col("_t0").cast("double")).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, [
        ("1'234", "Alpha  etf", "Growth", 1234.0), ("x", None, None, None), ("5", "Icore 50", "None given", 5.0)]))
    assert recipe.steps == steps and dict(steps[1].settings) == {"cap_length": 3}
    plain = landing.fund_sheet_load(spark, str(tmp_path / "in"), str(tmp_path / "plain"))
    assert plain.columns == ["file_path", "fields", "_t0"] and plain.filter("_t0 IS NOT NULL").count() == 1


def test_refused_sheets_are_recovered_in_any_form(spark, tmp_path):
    lines = [["1'000", 'é "x", y', *["z"] * 115, ""], ["x", "two\nlines", *[""] * 116]]
    quoted = lambda cell: '"' + cell.replace('"', '""') + '"' if cell else ""
    text = "\r\n\n".join(",".join(map(quoted, cells)) for cells in lines) + "\n"
    document = "\n".join(json.dumps({f"_c{i}": c or None for i, c in enumerate(cells) if c or i % 2}) for cells in lines)
    good = {"utf16.csv": text.encode("utf-16"), "_bom.csv": b"\xef\xbb\xbf" + text.encode(), "latin.csv": text.encode("latin-1"),
            "sheet.csv.gz": gzip.compress(text.encode()), "lines.json": document.encode(), "nul.csv": b"\0" + text.encode(), "plain.txt": text.encode()}
    bad = {"short.txt": b"a,b\n", "half.gz": gzip.compress(text.encode())[:-9], "other.json": b'{"_c0": 1}', "list.json": b'{"_c0": "1"}\n[]', "quote.txt": b'"a'}
    land(tmp_path / "in", {"ok.csv": ROW.format("5").encode(), "empty.txt": b"", **good, **bad})
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    landing.fund_sheet_load(spark, root, out)
    got = landing.recover_refused(spark, root, out).collect()
    want = [[c or None for c in cells] for cells in lines]
    for name in good:
        found = sorted((r for r in got if r["file_path"] == name), key=lambda r: r["fields"][0])
        assert [r["fields"] for r in found] == want, name
        assert [r["_t0"] for r in found] == [1000, None]
    assert len(got) == 2 * len(good)
    refused = spark.read.parquet(f"{out}/refused/*")
    assert {r["file_path"] for r in refused.filter("refusal IS NOT NULL").collect()} == set(bad)
    for _ in range(2):
        assert spark.read.parquet(f"{out}/loaded").count() == 1 + 2 * len(good)
        assert landing.recover_refused(spark, root, out).count() == 0
