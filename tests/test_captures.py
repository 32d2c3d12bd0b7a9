"""Text captures of the status tool, parsed from small made-up captures."""

from fleetscope.sources import captures


def _lines(spark, text, capture="c1"):
    rows = [(capture, i, line) for i, line in enumerate(text.split("\n"), start=1)]
    return spark.createDataFrame(rows, "capture string, line_no long, line string")


def test_struct_blocks(spark):
    # Made-up structure dump with a repeated key and quoted values.
    text = """header noise
struct ddtabdesc @ 0x1234:
    fn_owner = "informix"
    fn_name = "t_tmp1"
    ddt_partnum = 1048800
    ddt_cols = 0x10
    ddt_cols = 0x20
struct ddtabdesc @ 0x5678:
    fn_name = "t_tmp2"
    ddt_partnum = 1048801"""
    out = captures.parse_struct_captures(_lines(spark, text), ["fn_name", "ddt_partnum"]).orderBy("block").collect()
    assert [(r.struct_type, r.fn_name, r.ddt_partnum) for r in out] == [
        ("ddtabdesc", "t_tmp1", "1048800"), ("ddtabdesc", "t_tmp2", "1048801")]
    assert out[0].fields["ddt_cols"] == ["0x10", "0x20"]


def test_buffer_capture_carries_page_size(spark):
    # Made-up buffer-pool capture with two pools.
    text = """Buffer pool page size: 2048
partnum  total  btree  data  other  dirty
0x100002 10 2 7 1 0
1048579  5 0 5 0 1

Buffer pool page size: 4096
partnum  total  btree  data  other  dirty
0x300010 8 8 0 0 2
"""
    out = captures.parse_status_captures(_lines(spark, text), "buffers").orderBy("line_no").collect()
    assert [(r.partnum, r.total, r.pagesize) for r in out] == [(1048578, 10, 2048), (1048579, 5, 2048),
                                                              (3145744, 8, 4096)]


def test_network_rows_wrapped_over_two_lines(spark):
    # Made-up network capture; the second row wraps after its listener name.
    text = """sid address listener host service
12 0x4a tcp_main app01 9088
13 0x4b tcp_main
app02 9088
"""
    out = captures.parse_status_captures(_lines(spark, text), "network").orderBy("line_no").collect()
    assert [(r.sid, r.host) for r in out] == [(12, "app01"), (13, "app02")]


def test_open_tables_two_layouts(spark):
    # Made-up captures in the two open-table layouts.
    a = captures.parse_status_captures(_lines(spark, "address sessid tblsnum opens\n0xff 7 0x100005 2\n"), "open_tables")
    b = captures.parse_status_captures(_lines(spark, "tblsnum sessid address opens\n0x100005 7 0xff 2\n"), "open_tables")
    assert [(r.sid, r.partnum) for r in a.collect()] == [(7, 1048581)] == [(r.sid, r.partnum) for r in b.collect()]


def test_session_capture(spark):
    # Made-up session capture.
    text = """id       user     tty      pid      hostname threads  total      used
42       appsrv   -        4711     app01.corp 2        98304      81920

tid      name     rstcb            flags    curstk   status
101      sqlexec  4a2b3c           Y--P---  5120     cond wait  netnorm   -
102      psqlsrv  4a2b3d           ---P---  2048     sleeping secs: 1     -

Sess       SQL            Current            Iso Lock       SQL  ISAM F.E.
Id         Stmt type      Database           Lvl Mode       ERR  ERR  Vers  Explain
42         SELECT         billing            CR  Not Wait   0    0    9.24  Off

Current SQL statement :
  select * from invoices
  where id = ?

Last parsed SQL statement :
  select 1 from dual
"""
    r = captures.parse_session_captures(_lines(spark, text)).first()
    assert (r.sid, r.username, r.pid, r.hostname, r.nthreads, r.memtotal, r.memused) == (
        42, "appsrv", 4711, "app01", 2, 98304, 81920)
    assert [t.tid for t in r.threads] == [101, 102]
    assert (r.database, r.isolation, r.lock_mode) == ("billing", "CR", "Not Wait")
    assert r.current_sql == "select * from invoices where id = ?"
    assert r.last_sql == "select 1 from dual"


def test_session_capture_missing_sections_are_null(spark):
    # Made-up captures: one with identity and temp tables only, one without an identity row.
    first = """id       user     tty      pid      hostname threads  total      used
7        batch    -        99       db02     0        4096       1024

Temp tables :
  tmp_orders
  tmp_lines
"""
    second = """tid      name     rstcb            flags    curstk   status
5        sqlexec  4a2b3c           ---P---  512      running
"""
    lines = _lines(spark, first, "a").unionByName(_lines(spark, second, "b"))
    rows = captures.parse_session_captures(lines).collect()
    assert [r.capture for r in rows] == ["a"]
    r = rows[0]
    assert (r.sid, r.username, r.memtotal) == (7, "batch", 4096)
    assert r.threads is None and r.current_sql is None and r.last_sql is None and r.host_variables is None
    assert r.database is None and r.temp_tables == ["tmp_orders", "tmp_lines"]


def test_read_capture_files_numbers_lines_per_file(spark, tmp_path):
    # Made-up structure dumps in two files.
    (tmp_path / "a.txt").write_text("struct pool\n  name = \"a\"\n  size = 1\n")
    (tmp_path / "b.txt").write_text("struct pool\r\n  name = \"b\"\r\n")
    lines = captures.read_capture_files(spark, str(tmp_path))
    per = {}
    for r in lines.collect():
        per.setdefault(r.capture.rsplit("/", 1)[1], []).append((r.line_no, r.line))
    assert sorted(per["a.txt"])[:3] == [(1, "struct pool"), (2, '  name = "a"'), (3, "  size = 1")]
    assert sorted(per["b.txt"])[:2] == [(1, "struct pool"), (2, '  name = "b"')]
    blocks = captures.parse_struct_captures(lines, fields=["name"]).collect()
    assert sorted(b.name for b in blocks) == ["a", "b"]
