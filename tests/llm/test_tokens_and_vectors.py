"""Token counts, vector clusters and token alignment against plain versions.  All texts are made up for the tests."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import alignment, centroids, encoding, queries, token_counts
from tillroll.llm.tables import tokenizer_file
from tillroll.sources.sinks import versions

BYTES, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
ODD = [
    (1, "a cat sat"), (1, "a cat sat"), (2, "a cat sat"), (3, None), (4, ""), (5, " "), (6, "two  spaces\n \n and  more "), (7, "x <|endoftext|> y\n <|endoftext|>"),
    (8, "under▁score"), (9, "naïve café 日本語 🙂 <s> </s>"), (10, "tab\t x \x1c y  z"), (None, "no id"), (None, None), (11, "long word " * 4000), (12, "a" * 3000),
]


def _docs(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n_tokens int, digest int").repartition(3)


@lru_cache
def _plain():
    """The tokenizer as it comes, and one for which special strings are plain text."""
    plain, literal = Tokenizer.from_file(BYTES), Tokenizer.from_file(BYTES)
    literal.encode_special_tokens = True
    return plain, literal


@lru_cache
def _counter():
    return token_counts.token_counter(BYTES)


@lru_cache
def _aligner():
    return alignment.Aligner(BYTES, PIECES)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*"ab \n\t\x1c é1!'s▁", "<|endoftext|>", "the", " the", "  "])).map("".join))
def test_counts_and_ids_by_word_are_those_of_whole_texts(text):
    plain, literal = _plain()
    assert _counter()(text) == len(plain.encode(text, add_special_tokens=False).ids)
    both = _aligner()
    if text and "▁" not in text:
        a, b = both.ids(text)
        assert a == literal.encode(f" {text}", add_special_tokens=False).ids and b == SentencePieceProcessor(model_file=PIECES).encode(text)
        assert list(both.align([text])) == [both.align_whole(text)]
    else:
        assert list(both.align([text])) == [alignment.NOTHING]


def test_token_counts_encode_each_text_once(spark, tmp_path):
    plain = Tokenizer.from_file(BYTES)
    want = sorted((str(k), len((x or "").encode()), len(plain.encode(x or "", add_special_tokens=False).ids)) for k, x in ODD)
    cache = str(tmp_path / "cache")

    def counted(rows):
        return sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(_docs(spark, rows), BYTES, cache).collect())

    assert counted(ODD) == want
    folder = f"{cache}/{token_counts.tokenizer_version(BYTES)}"
    assert spark.read.parquet(*versions(spark, folder)).count() == len({x or "" for _, x in ODD})
    assert counted([*ODD, (99, "one new text")]) == sorted([*want, ("99", 12, 3)])
    assert spark.read.parquet(versions(spark, folder)[-1]).count() == 1
    assert counted([]) == []
    pieces = token_counts.count_tokens(_docs(spark, ODD[:1]), PIECES, cache).first()
    assert pieces.n_tokens == len(SentencePieceProcessor(model_file=PIECES).encode(ODD[0][1]))


def test_many_texts_are_encoded_together_and_each_piece_once(monkeypatch):
    path = tokenizer_file()
    plain = Tokenizer.from_file(path)
    texts = [None, "", "  The café,\nthe CAFÉ!! ", "a\x1cb c", "\u3000Don't\x85 123 İst ẞ", "<|endoftext|> the", "the café***"]
    want = [plain.encode(x or "", add_special_tokens=False).ids for x in texts]
    for most in (2, encoding.MOST_CHUNKS):
        monkeypatch.setattr(encoding, "MOST_CHUNKS", most)
        together = encoding.TextEncoder(path)
        for part in (slice(None), slice(2, 5), slice(0, 0)):
            got = together.encode_texts(pa.array(texts, pa.string())[part])
            assert [np.frombuffer(x.as_buffer(), "<u4").tolist() for x in got] == want[part]
    pieces = together.many_pieces.strings.to_pylist()
    assert len(pieces) == len({*pieces}) and {"the", "café", "***"} <= {*pieces}


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_common_ranks_are_those_of_the_common_values(a, b):
    a, b = sorted(a), sorted(b)
    in_a, in_b = alignment.common_ranks(a, b)
    assert [a[k] for k in in_a] == [b[k] for k in in_b] == sorted({*a} & {*b})


def test_alignment_matches_a_plain_version(spark):
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    rng = random.Random(4)
    rows = [*ODD, *((100 + k, " ".join(rng.choices(["the", "unhappily", "café", "12345", "don't", "xqzzk", "\n\n"], k=rng.randint(1, 30)))) for k in range(60))]
    links, told = defaultdict(list), {}
    for n, (_, text) in enumerate(rows):
        data, ends, both = f" {text}".encode(), [], _aligner()
        if not text or "▁" in text:
            continue
        for ids, pieces in ((first.encode(f" {text}", add_special_tokens=False).ids, both.bytes_a), (second.encode(text), both.bytes_b)):
            assert b"".join(pieces[k] for k in ids) == data
            ends.append(dict(zip(itertools.accumulate(len(pieces[k]) for k in ids), ids, strict=True)))
        a, b = ends
        both, before, groups = sorted(a.keys() & b.keys()), 0, []
        for end in both:
            groups.append("|".join(",".join(str(x[k]) for k in sorted(x) if before < k <= end) for x in (a, b)))
            links[n].append((a[end], b[end]))
            before = end
        told[n] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(x for own in links.values() for x in own)
    most = defaultdict(int)
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    want = []
    for n, (doc_id, _) in enumerate(rows):
        n_a, n_b, n_groups, digest = told.get(n, (0, 0, 0, ""))
        own = links[n]
        want.append((str(doc_id), n_a, n_b, n_groups, len(own), sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own), digest))
    docs = _docs(spark, rows)
    for common in (alignment.COMMON, 20):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(alignment, "COMMON", common)
            got = alignment.align_tokens(docs, BYTES, PIECES).collect()
        assert sorted((str(r.doc_id), *r[1:]) for r in got) == sorted(want)
    assert alignment.align_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def test_bounds_hold_and_the_nearest_centroid_is_exact():
    rng = np.random.default_rng(2)
    for width, spread in ((64, 700), (64, 2), (3, 50)):
        middles = rng.integers(-spread, spread, (12, width))
        rows = middles[rng.integers(0, 12, 500)] + rng.integers(-spread // 4 - 1, spread // 4 + 2, (500, width))
        others = np.vstack([middles, middles[:2], rows[:5]])  # ties among centroids
        simplex = centroids.Simplex(others)
        apexes, tops = simplex.apexes(rows), simplex.apexes(others)
        exact = ((rows[:, None] - others) ** 2).sum(2)
        flat = ((apexes[:, None, :-1] - tops[:, :-1]) ** 2).sum(2)
        assert (flat + (apexes[:, None, -1] - tops[:, -1]) ** 2 <= exact + 1).all()
        assert (flat + (apexes[:, None, -1] + tops[:, -1]) ** 2 >= exact - 1).all()
        cluster, distance, compared = centroids.nearest(rows, apexes, others, tops)
        assert cluster.tolist() == exact.argmin(1).tolist() and distance.tolist() == exact.min(1).tolist()
        assert compared < exact.size / 2


def test_clusters_match_a_plain_version(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = [(k, (rng.normal(size=64) * 0.1 + (k % 7)).astype(np.float32).tolist()) for k in range(300)]
    bad = [(900, None), (901, []), (902, [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] + [0.0] * 63), (905, [None] + [0.0] * 63)]
    spark.createDataFrame([(*r, 1) for r in good + bad], "vec_id long, embedding array<float>, distance int").write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = np.array([[int(np.floor(float(x) * 256)) for x in v] for _, v in good])
    middles = rows[sorted(range(300), key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:40]].copy()

    def assign():
        apart = ((rows[:, None] - middles) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(5):
        cluster, _ = assign()
        for k in set(cluster.tolist()):
            middles[k] = rows[cluster == k].sum(0) // (cluster == k).sum()
    cluster, distance = assign()
    want = [(k, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), hashlib.sha256(",".join(map(str, middles[c].tolist())).encode()).hexdigest()) for k, (c, d) in enumerate(zip(cluster, distance, strict=True))]
    assert sorted(map(tuple, queries.clustered_embeddings(spark, str(tmp_path)).collect())) == want
    none = tmp_path / "none"
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(none / "embeddings.parquet"))
    assert queries.clustered_embeddings(spark, str(none)).count() == 0
    repeated = tmp_path / "repeated"
    spark.createDataFrame([(None, [1.0] * 64), (7, [2.0] * 64), (7, [2.0] * 64)], "vec_id long, embedding array<float>").write.parquet(str(repeated / "embeddings.parquet"))
    assert sorted((str(r.vec_id), r.distance) for r in queries.clustered_embeddings(spark, str(repeated)).collect()) == [("7", 0), ("7", 0), ("None", 0)]
