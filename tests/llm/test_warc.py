"""Archives: exact round trip, revisits, and faults that the reader must tell."""

import zstandard

from macrotide.llm.warc import DICTIONARY_FRAME, base32_sha1, read_archives, record, resolved, train_dictionary, write_archives
from macrotide.session import fresh_dir

SCHEMA = "page_id long, url string, html string, archive string"


def test_round_trip(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    got = read_archives(write_archives(pages, fresh_dir(spark, "warc"))).toPandas()
    want = {f"<urn:page:{r['page_id']}>": (r["html"] or "").encode() for r in pages.collect()}
    assert got["error"].isna().all() and sorted(got["record_id"]) == sorted(want)
    for row in got[got["record_type"] == "response"].itertuples():
        assert bytes(row.payload) == want[row.record_id] and row.payload_digest == base32_sha1(want[row.record_id])
    for row in got[got["record_type"] == "revisit"].itertuples():
        assert want[row.record_id] == want[row.refers_to]


def test_equal_payloads_revisit_the_largest_id(spark):
    rows = [(1, "http://a.test/x y", "same", "x"), (3, None, "same", "x"), (2, "u", "same", None), (None, "u", "same", "x"),
            (4, "u", None, "x"), (5, "u", "", "x"), (6, "u", "long " * 300_000, "x")]
    archives = write_archives(spark.createDataFrame(rows, SCHEMA), fresh_dir(spark, "warc"))
    got = {r["record_id"]: r for r in read_archives(archives).collect()}
    told = {k: (r["record_type"], r["refers_to"]) for k, r in got.items() if k.startswith("<urn:page")}
    assert told == {"<urn:page:1>": ("revisit", "<urn:page:3>"), "<urn:page:2>": ("revisit", "<urn:page:3>"),
                    "<urn:page:3>": ("response", None), "<urn:page:4>": ("revisit", "<urn:page:5>"),
                    "<urn:page:5>": ("response", None), "<urn:page:6>": ("response", None)}
    assert len(got) == 7 and got["<urn:page:1>"]["target_uri"] == "http://a.test/x%20y"
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), fresh_dir(spark, "warc"))).collect() == []


def test_faults_are_told(spark, tmp_path):
    good = record("<a>", "u", b"text", base32_sha1(b"text"), None, "2026-01-01T00:00:00Z")
    dictionary = train_dictionary([b"header number %d of a made-up page" % (i * 7919) for i in range(2000)], 2000)
    packed = zstandard.ZstdCompressor().compress(dictionary)  # a dictionary may be compressed itself
    pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
    frames = [good, good.replace(b"text\r\n", b"texts\r\n"), good.replace(b"text\r\n", b"tint\r\n"),
              good.replace(b"WARC-Date", b"X-Date"), b"no record"]
    front = DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
    (tmp_path / "a.warc.zst").write_bytes(front + b"".join(map(pack, frames)) + pack(good)[:-9])
    got = read_archives(spark.createDataFrame([(str(tmp_path / "a.warc.zst"),)], "archive string")).collect()
    faults = [r["error"] for r in got]
    assert faults[0] is None and bytes(got[0]["payload"]) == b"text"
    for fault, word in zip(faults[1:], ("Content-Length", "digest", "warc-date", "not a WARC", "frame"), strict=True):
        assert word in fault


def test_reading_goes_on_after_a_broken_frame(spark, tmp_path):
    texts = [b"text %d " % i * 50 for i in range(5)]
    made = [record(f"<{i}>", "u", text, base32_sha1(text), None, "2026-01-01T00:00:00Z") for i, text in enumerate(texts)]
    frames = [zstandard.ZstdCompressor(write_checksum=True).compress(r) for r in made]
    frames[1] = frames[1][:-6] + bytes(6)  # made up: damaged at its end
    frames[3] = frames[3][:20]
    (tmp_path / "b.warc.zst").write_bytes(b"".join(frames))
    got = read_archives(spark.createDataFrame([(str(tmp_path / "b.warc.zst"),)], "archive string")).collect()
    assert [r["record_id"] for r in got if r["error"] is None] == ["<0>", "<2>", "<4>"]
    assert sum("frame" in (r["error"] or "") for r in got) >= 2


def test_revisits_of_a_repeated_id_keep_their_own_size(spark):
    rows = [(9, "u", "four", None), (9, "v", "eight888", None), (1, "u", "four", None), (2, "u", "eight888", None)]
    records = resolved(read_archives(write_archives(spark.createDataFrame(rows, SCHEMA), fresh_dir(spark, "warc")))).collect()
    assert sorted((r["record_id"], r["payload_bytes"]) for r in records) == [
        ("<urn:page:1>", 4), ("<urn:page:2>", 8), ("<urn:page:9>", 4), ("<urn:page:9>", 8)]
