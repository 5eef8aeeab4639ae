"""License notices in whole, damaged, lined-up and missing form."""

from lakeload.llm import license_scan as ls


def test_notices_are_found_where_they_stand(spark):
    filler = " ".join(f"word{i}" for i in range(500))
    permission = ls.NOTICES["MIT-permission"]
    damaged = permission.replace("charge", "payment").upper()
    rows = [(1, f"{filler} {ls.NOTICES['MIT']} {filler}"), (2, f"{filler}\n# {damaged}"), (3, filler),
            (4, None), (5, ""), (6, ls.NOTICES["GPL-3.0"]), (7, "Released under the"), (8, "MIT License. " + filler),
            (9, " ".join(permission.split()[:20])), (9, ls.NOTICES["CC-BY-NC-4.0"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [[x["license"] for x in r["licenses"]] for r in ls.scan_licenses(docs).collect()]
    assert got == [["MIT"], ["MIT-permission"], [], [], [], ["GPL-3.0"], [], [], [], ["CC-BY-NC-4.0"]]
    first = ls.scan_licenses(docs).first()["licenses"][0]
    assert first["first_word"] == 500 and first["containment"] == 1.0
    assert ls.scan_licenses(docs.limit(0)).count() == 0


def test_usual_forms_and_whole_texts(spark):
    forms = {"Licensed under the MIT License": ["MIT"], "(c) 2020 X. All rights reserved.": ["All-rights-reserved"],
             "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"], "CC BY-SA 4.0": ["CC-BY-SA-4.0"],
             "released under the GNU Affero General Public License v3": ["AGPL-3.0"],
             "distributed under the ISC license": ["ISC"], "licensed under the GNU General Public License": ["GPL"],
             ls.NOTICES["LGPL-notice"]: ["LGPL", "LGPL-notice"], ls.NOTICES["GPL-notice"]: ["GPL", "GPL-notice"],
             ls.NOTICES["AGPL-notice"]: ["AGPL", "AGPL-notice"], "all rights": [],
             "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"], "reserved. All": []}
    whole = dict(ls.wordings())["GPL-2.0-text"]
    rows = [*enumerate(forms), (99, "some code\n" * 300 + whole + "more code\n" * 300)]
    got = [[x["license"] for x in r["licenses"]]
           for r in ls.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()]
    assert got[:-1] == list(forms.values())
    assert "GPL-2.0-text" in got[-1]
