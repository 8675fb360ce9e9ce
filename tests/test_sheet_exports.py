"""Form sheets read from exported CSV files."""

import json

from landledger.sources.sheets import CLIENT_SHEET, read_sheet_exports, route_submissions


def test_each_header_names_its_cells(spark, tmp_path):
    # Made-up rows: the same sheet exported twice with its columns in another order.
    one, two = tmp_path / "one.csv", tmp_path / "two.csv"
    one.write_text('submit,client_name,address\nTRUE,"Asha ""A"" Rao","1 Hill Road\nPune"\n,,\nFALSE,Ben,\n')
    two.write_text('address, client_name,submit\n"1 Hill Road\nPune","Asha ""A"" Rao",TRUE\n,,\n,Ben,FALSE\n')
    rows = read_sheet_exports(spark, [(CLIENT_SHEET, str(one)), ("Other", str(two))])
    found = {sheet: [(r.row_number, r.cells) for r in rows.filter(rows.sheet_name == sheet).sort("row_number").collect()]
             for sheet in (CLIENT_SHEET, "Other")}
    assert found[CLIENT_SHEET] == found["Other"] and [n for n, _ in found["Other"]] == [2, 3, 4]
    assert json.loads(found["Other"][0][1]) == {
        "address": "1 Hill Road\nPune", "client_name": 'Asha "A" Rao', "submit": "TRUE"}
    assert {tuple(r) for r in route_submissions(rows).collect()} == {
        (CLIENT_SHEET, 2, "client", None), ("Other", 2, None, "Unknown sheet: Other")}
