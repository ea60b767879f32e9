"""The command line runs the build steps end to end on a small supply folder.

The supply lines are made up for the test.
"""

import os

from gazette.__main__ import main
from gazette.plans import build as B

LINES = [
    '10,"CUSTODIAN",9000,2026-06-30,1,2026-06-30,00:00:30,"2.0","F"',
    '15,"I",1,7,"HIGH STREET","GREEN","TOWN","AREA","ENG",2001-01-01,,2001-01-01,2001-01-01',
    '21,"I",2,100,1,,,,1.0,2.0,3.0,4.0,1,9000,"E",2001-01-01,,,2001-01-01,"D","AB1 2CD",0',
    '24,"I",3,100,"L1","ENG",1,2001-01-01,,,2001-01-01,,,,,,12,,,,,7,1,,,',
    '99,0,5,2026-06-30,00:00:31',
]


LATER = [
    '15,"U",9,7,"LOW STREET","GREEN","TOWN","AREA","ENG",2001-01-01,,2027-01-01,2001-01-01',
    '31,"I",10,100,"O1","THE KITE SHOP","",2027-01-01,,2027-01-01,2027-01-01',
]


def write_lines(folder, lines):
    os.makedirs(folder)
    with open(os.path.join(folder, "f.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_split_then_flatfile_then_stats_then_update(spark, scratch, capsys):
    write_lines(os.path.join(scratch, "supply", "vol"), LINES)
    write_lines(os.path.join(scratch, "changes"), LATER)
    tables = os.path.join(scratch, "tables")
    out = os.path.join(scratch, "flat")
    main(["split", "--supply", os.path.join(scratch, "supply"), "--tables", tables])
    main(["flatfile", "--tables", tables, "--out", out, "--chunks", "2"])
    main(["stats", "--flatfile", out])
    printed = capsys.readouterr().out
    assert '"passed": true' in printed and "total_uprns" in printed
    rows = [r.address_concat for r in B.read_flatfile(spark, out).collect()]
    assert rows == ["12 HIGH STREET GREEN TOWN"]
    main(["update", "--tables", tables, "--changes", os.path.join(scratch, "changes"),
          "--new-tables", os.path.join(scratch, "current"), "--flatfile", out])
    rows = sorted(r.address_concat for r in B.read_flatfile(spark, out).collect())
    assert rows == ["12 LOW STREET GREEN TOWN", "THE KITE SHOP 12 LOW STREET GREEN TOWN"]
