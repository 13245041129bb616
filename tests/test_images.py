"""Image decoding and pixel features against hand-computed values and plain-loop definitions."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import types as T

from pngs import write_png
from vitreo.functions.png import PngError, _unfilter, decode
from vitreo.operators.images import decode_and_featurise, duplicate_files, feature_batch

RNG = np.random.default_rng(5)


@pytest.mark.parametrize("ftype", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("interlace", [False, True])
def test_decode_rgb_all_filters(ftype, interlace):
    img = RNG.integers(0, 256, (9, 11, 3))
    rgb, ch = decode(write_png(img, 2, 8, ftype=ftype, interlace=interlace))
    assert ch == 3 and (rgb == img).all()


def test_decode_other_colour_types():
    grey = RNG.integers(0, 256, (5, 6, 1))
    rgb, ch = decode(write_png(grey, 0))
    assert ch == 1 and (rgb == np.repeat(grey, 3, axis=2)).all()
    rgba = RNG.integers(0, 256, (5, 6, 4))
    rgb, ch = decode(write_png(rgba, 6))
    assert ch == 4 and (rgb == rgba[:, :, :3]).all()
    ga = RNG.integers(0, 256, (4, 3, 2))
    rgb, ch = decode(write_png(ga, 4))
    assert ch == 2 and (rgb[:, :, 1] == ga[:, :, 0]).all()
    pal = RNG.integers(0, 256, (4, 3))
    idx = RNG.integers(0, 4, (5, 7, 1))
    rgb, ch = decode(write_png(idx, 3, 2, palette=pal))
    assert ch == 3 and (rgb == pal[idx[:, :, 0]]).all()
    deep = RNG.integers(0, 65536, (3, 4, 3))
    rgb, _ = decode(write_png(deep, 2, 16))
    assert (rgb == deep >> 8).all()
    bits = RNG.integers(0, 2, (5, 9, 1))
    rgb, _ = decode(write_png(bits, 0, 1))
    assert (rgb[:, :, 0] == bits[:, :, 0] * 255).all()


def test_bad_files_raise():
    good = write_png(RNG.integers(0, 256, (4, 4, 3)), 2)
    for bad in [b"", good[:-20], b"junk" * 10, good[:30] + b"x" + good[31:]]:
        with pytest.raises(PngError):
            decode(bad)


def test_decode_job_turns_bad_files_into_error_rows(spark):
    good = write_png(RNG.integers(0, 256, (6, 5, 3)), 2)
    rows = [("/a/good.png", good), ("/a/empty.png", b""), ("/a/cut.png", good[:25]), ("/a/junk.png", b"\x00" * 40)]
    files = spark.createDataFrame(rows, "path string, content binary")
    got = {r["path"]: r for r in decode_and_featurise(files).collect()}
    assert (got["/a/good.png"]["height"], got["/a/good.png"]["width"]) == (6, 5)
    assert got["/a/good.png"]["error"] is None
    for p in ("/a/empty.png", "/a/cut.png", "/a/junk.png"):
        assert got[p]["error"] and got[p]["height"] is None
    only = decode_and_featurise(files, ("color_hist",), decodable_only=True).collect()
    assert [r["path"] for r in only] == ["/a/good.png"]


def lbp_by_loops(g):
    h, w = g.shape
    codes = np.zeros((h, w), int)

    def at(r, c):
        return g[r, c] if 0 <= r < h and 0 <= c < w else 0.0

    for y in range(h):
        for x in range(w):
            bits = []
            for p in range(8):
                rr = y + round(-math.sin(2 * math.pi * p / 8), 5)
                cc = x + round(math.cos(2 * math.pi * p / 8), 5)
                r0, c0 = math.floor(rr), math.floor(cc)
                fr, fc = rr - r0, cc - c0
                v = ((1 - fr) * (1 - fc) * at(r0, c0) + (1 - fr) * fc * at(r0, c0 + 1)
                     + fr * (1 - fc) * at(r0 + 1, c0) + fr * fc * at(r0 + 1, c0 + 1))
                bits.append(1 if v >= g[y, x] else 0)
            changes = sum(bits[i] != bits[i - 1] for i in range(8))
            codes[y, x] = sum(bits) if changes <= 2 else 9
    return codes


def resize_by_loops(img, size, kernel, taps):
    h, w, _ = img.shape
    out = np.zeros((size, size, 3))
    for oy in range(size):
        for ox in range(size):
            sy = (oy + 0.5) * h / size - 0.5
            sx = (ox + 0.5) * w / size - 0.5
            acc = np.zeros(3)
            for iy in range(math.floor(sy) - taps + 1, math.floor(sy) + taps + 1):
                for ix in range(math.floor(sx) - taps + 1, math.floor(sx) + taps + 1):
                    wgt = kernel(sy - iy) * kernel(sx - ix)
                    acc += wgt * img[min(max(iy, 0), h - 1), min(max(ix, 0), w - 1)]
            out[oy, ox] = acc
    return np.floor(out + 0.5).clip(0, 255)


def test_feature_batch_keeps_values_and_gaps():
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("tensor", T.ArrayType(T.FloatType()))])
    rows = [{"path": "a", "tensor": np.array([1, 2], np.float32)}, {"path": "b", "tensor": None},
            {"path": None, "tensor": np.array([3], np.float32)}]
    assert feature_batch(rows, schema).to_pylist() == [
        {"path": "a", "tensor": [1, 2]}, {"path": "b", "tensor": None}, {"path": None, "tensor": [3]}]
    assert feature_batch(rows[1:2], schema).to_pylist() == [{"path": "b", "tensor": None}]


def test_duplicate_files(spark):
    a = write_png(RNG.integers(0, 256, (3, 3, 3)), 2)
    rows = [("/x/2.png", 1, a), ("/x/1.png", 1, a), ("/x/3.png", 1, b"other"), ("/y/e1", 0, b""), ("/y/e0", 0, b"")]
    files = spark.createDataFrame(rows, "path string, length bigint, content binary")
    got = sorted((r["first_path"], r["paths"], r["file_count"], r["length"]) for r in duplicate_files(files).collect())
    assert got == [("/x/1.png", ["/x/1.png", "/x/2.png"], 2, len(a)), ("/y/e0", ["/y/e0", "/y/e1"], 2, 0)]


def test_jvm_decoded_folder_matches_python_decoding(spark):
    import os
    import tempfile

    from vitreo.operators.images import features_from_decoded
    from vitreo.sources.tables import read_decoded_images, read_image_folder

    folder = tempfile.mkdtemp(prefix="photos-")
    os.makedirs(os.path.join(folder, "intake-001"))
    samples = {"rgb.png": write_png(RNG.integers(0, 256, (7, 5, 3)), 2),
               "grey.png": write_png(RNG.integers(0, 256, (6, 6, 1)), 0),
               "rgba.png": write_png(RNG.integers(0, 256, (4, 5, 4)), 6),
               "junk.png": b"junk" * 10, "empty.png": b""}
    for name, data in samples.items():
        with open(os.path.join(folder, "intake-001", name), "wb") as fh:
            fh.write(data)
    jvm = {os.path.basename(r["path"]): r for r in
           features_from_decoded(read_decoded_images(spark, folder), ("color_hist", "texture_hist")).collect()}
    py = {os.path.basename(r["path"]): r for r in
          decode_and_featurise(read_image_folder(spark, folder), ("color_hist", "texture_hist")).collect()}
    # Spark's file sources skip zero-length files; every other file must be there.
    assert set(jvm) == set(py) == set(samples) - {"empty.png"}
    for name in ("rgb.png", "grey.png", "rgba.png"):
        assert jvm[name]["error"] is None
        assert np.allclose(jvm[name]["color_hist"], py[name]["color_hist"])
        assert np.allclose(jvm[name]["texture_hist"], py[name]["texture_hist"])
    assert jvm["junk.png"]["error"] and py["junk.png"]["error"] and jvm["junk.png"]["color_hist"] is None


def test_mixed_filters_equal_byte_by_byte_decoding():
    for rows, width, bpp in ((9, 7, 3), (1, 5, 4), (6, 1, 2), (1, 1, 1), (30, 11, 6)):
        lines = RNG.integers(0, 256, (rows, 1 + width * bpp), dtype=np.uint8)
        lines[:, 0] = RNG.integers(0, 5, rows)
        wanted = np.zeros((rows + 1, (width + 1) * bpp), int)  # a border of zeros above and to the left
        for y, (kind, *deltas) in enumerate(lines.tolist(), 1):
            for i, delta in enumerate(deltas, bpp):
                a, b, c = wanted[y, i - bpp], wanted[y - 1, i], wanted[y - 1, i - bpp]
                paeth = min((a, b, c), key=lambda v: abs(a + b - c - v))
                wanted[y, i] = (delta + (0, a, b, (a + b) // 2, paeth)[kind]) % 256
        assert (_unfilter(memoryview(lines.tobytes()), rows, width * bpp, bpp) == wanted[1:, bpp:]).all()
