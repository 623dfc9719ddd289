import hashlib
import random

from gridcast.llm import warc

DATE = "2024-01-01T00:00:00Z"


def archive(n=6, packed=True):
    records = [warc.record_bytes(i, f"http://x.example/{i}", b"page %d " % i * 50, None, DATE) for i in range(n)]
    return [warc.gzip_member(r) + warc.EMPTY_MEMBER if packed else r for r in records]


def found(data):
    return [int(warc.key_of(r.headers["warc-record-id"])) for _, _, r in warc.salvage(data) if isinstance(r, warc.Record)]


def gaps(data):
    return [(a, b) for a, b, r in warc.salvage(data) if isinstance(r, str)]


def test_damage_costs_only_the_damaged_record():
    # The archives are damaged on purpose here.
    for packed in (True, False):
        parts = archive(packed=packed)
        assert found(b"".join(parts)) == list(range(6)) and not gaps(b"".join(parts))
        flipped = bytearray(parts[2])
        flipped[len(flipped) // 2] ^= 0xFF
        start = len(parts[0] + parts[1])
        data = b"".join([*parts[:2], bytes(flipped), *parts[3:]])
        assert found(data) == [0, 1, 3, 4, 5]
        (a, b), = gaps(data)
        assert a == start and b == start + len(parts[2])
        assert found(b"".join([b"noise", *parts])) == list(range(6))
        assert found(b"".join(parts)[:-200 if packed else -20]) == [0, 1, 2, 3, 4]


def test_damage_inside_a_member_of_many_records():
    # The archives are damaged on purpose here. Random pages don't shrink, so each has its own part of the member.
    pages = [random.Random(i).randbytes(3000) for i in range(30)]
    parts = [warc.record_bytes(i, "u", page, None, DATE) for i, page in enumerate(pages)]
    flipped = bytearray(parts[2])
    flipped[-100] ^= 0xFF
    packed = warc.gzip_member(b"".join([*parts[:2], bytes(flipped), *parts[3:]]))
    after = warc.gzip_member(warc.record_bytes(30, "u", b"after", None, DATE))
    assert found(packed + after) == [0, 1, *range(3, 31)]
    assert gaps(packed + after) == [(0, len(packed))]
    start = len(parts[0] + parts[1])
    reason, = (r for _, _, r in warc.salvage(packed) if isinstance(r, str))
    assert reason.startswith(f"bytes {start} to {start + len(parts[2])} of the unpacked content")

    whole = warc.gzip_member(b"".join(parts))
    assert found(whole) == list(range(30)) and not gaps(whole)
    cut = whole[:len(whole) // 2]
    assert found(cut) == list(range(len(found(cut)))) and 13 <= len(found(cut)) <= 15 and gaps(cut)
    for level in (0, 6):
        packer = warc.zlib.compressobj(level, wbits=31)
        broken = bytearray(packer.compress(b"".join(parts)) + packer.flush())
        broken[len(broken) // 2] ^= 0xFF
        keys = found(bytes(broken) + after)
        assert keys[:13] == list(range(13)) and keys[-1] == 30 and keys == sorted(set(keys)) and gaps(bytes(broken) + after)


def test_random_damage_never_invents_records():
    rng, data = random.Random(3), b"".join(archive(20))
    for _ in range(60):
        broken = bytearray(data)
        for _ in range(rng.randrange(1, 5)):
            at = rng.randrange(len(broken))
            broken[at:at + rng.randrange(1, 90)] = rng.randbytes(rng.randrange(0, 90))
        keys = found(bytes(broken))
        assert keys == sorted(set(keys)) and len(keys) >= 12


def test_pages_come_back_and_copies_are_revisits(spark, tmp_path):
    page = "<p>ü</p>" * 200
    rows = [(1, "u\r\nX: y", page), (2, None, page), (3, "u", page), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (7, "u", "z" * 300_000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page long, url string, html string, refers_to int")
    warc.write_warc(pages, "page", "url", "html", str(tmp_path / "w"), DATE)
    out = {int(r["key"]): r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 7]
    for key, _, html in rows:
        payload = (html or "").encode()
        assert out[key]["payload_bytes"] == len(payload)
        assert out[key]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert out[key]["record_type"] == ("revisit" if key in (1, 2) else "response")
        assert out[key]["refers_to"] == ("3" if key in (1, 2) else None)
        assert out[key]["payload"] == (None if key in (1, 2) else payload)


def test_no_pages(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([], "p long, u string, h string"), "p", "u", "h", str(tmp_path / "w"), DATE)
    assert warc.read_warc(spark, str(tmp_path / "w")).count() == 0
