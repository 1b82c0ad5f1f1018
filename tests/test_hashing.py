import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.functions.hashing import fnv1a64_array, poly31_array


def poly31_bytes(s):
    h = 0
    for b in s.encode("utf-8"):
        h = (h * 31 + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def fnv1a64_bytes(s):
    h = 0xCBF29CE484222325
    for b in s.encode("utf-8"):
        h = ((h ^ b) * 0x100000001B3) & 0xFFFFFFFFFFFFFFFF
    return h - (1 << 64) if h >= (1 << 63) else h


def test_known_vectors():
    words = ["", "a", "CA", '"CA"', "foobar", "Müller", "polygenelubricants"]
    arr = pa.array(words)
    assert list(poly31_array(arr)) == [0, 97, 2142, 1079330, -1268878963, 2107420819, -2147483648]
    expected = ["CBF29CE484222325", "AF63DC4C8601EC8C", "090F2F07B5A6B249", "6CED10844F263611",
                "85944171F73967E8", "83E06783F7B17FDC", "B2C314119C96DD27"]
    assert [format(int(h) & 0xFFFFFFFFFFFFFFFF, "016X") for h in fnv1a64_array(arr)] == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), max_size=30), st.integers(0, 5))
def test_batches_match_byte_loop(values, cut):
    arr = pa.array(values, type=pa.string()).slice(min(cut, len(values)))
    kept = values[min(cut, len(values)):]
    assert list(poly31_array(arr)) == [0 if v is None else poly31_bytes(v) for v in kept]
    got = fnv1a64_array(arr)
    for g, v in zip(got, kept):
        if v is not None:
            assert int(g) == fnv1a64_bytes(v)
