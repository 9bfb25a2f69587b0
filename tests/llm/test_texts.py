"""Parts that work on one text, against plain versions of the same thing.  All texts are made up for the tests."""

import base64
import itertools
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tillroll.llm import decontaminate, grammar, licenses, packing, piecewise, repeats, secrets, simhash, suffixes, toxicity


def test_fingerprint_counts_every_bit():
    def plain(text):
        words = "".join(x.lower() if "A" <= x <= "Z" else x for x in text).encode().split()
        parts = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] if len(words) > 2 else [b" ".join(words)] * bool(words)
        hashes = [xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    for text in ("", "  \n", "One", "ONE two", "É a b c d E f g", "a b c a b c a b c", "x " * 500):
        assert simhash.fingerprint(text) == plain(text)
    assert simhash.fingerprint(None) == 0


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_every_close_pair_shares_a_segment_chain(distance):
    rng = random.Random(distance)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for k in rng.sample(range(64), rng.randint(1, distance)):
            b ^= 1 << k
        values = np.array([a, b], np.uint64)
        parts = simhash.segments(distance)
        assert any(simhash.near(values, k, distance) for k, (low, n) in enumerate(parts) if not (a ^ b) >> low & (1 << n) - 1)


def test_two_replaced_words_in_thirteen_always_leave_a_seed():
    for wrong in itertools.combinations(range(decontaminate.MIN_WORDS), 2):
        assert any(all(start + k not in wrong for k in seed) for seed in decontaminate.SEEDS for start in range(decontaminate.MIN_WORDS - max(seed)))


def test_leaks_survive_replaced_words_and_clean_text_stays_clean():
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew potent coffee at dawn"
    passages = decontaminate.Passages([(4, item), (5, "six short words stand right here"), (6, "too short"), (7, None)])
    changed = item.replace("lazy", "sleepy").replace("brew", "make")
    assert passages.search(f"Well. {changed.upper()}! Bye") == [(4, 1, 17, 15)]
    assert passages.search("so six short words stand right here ok") == [(5, 1, 6, 6)]
    assert passages.search("so six short words sit right here, too short, the lazy dog") == []
    assert passages.search(None) == passages.search("") == []


def test_license_notices_are_found_where_they_stand():
    notices, text = licenses.Notices(), "foo bar " * 300 + "Released under the MIT License. " + "baz " * 400
    [(name, start, end, held)] = notices.search(text)
    assert (name, text[start:end], held) == ("MIT", "Released under the MIT License", 1.0)
    assert notices.search("the license is under release and MIT is a school") == notices.search(None) == []


@pytest.mark.parametrize("name, notice", [
    ("All-rights-reserved", "All rights reserved"), ("MIT", "Licensed under the MIT License"), ("MIT", "SPDX-License-Identifier: MIT"), ("MIT-0", "SPDX-License-Identifier: MIT-0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"), ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
])
def test_usual_notices_are_found_under_their_own_name(name, notice):
    text = "foo bar " * 50 + notice + ". " + "baz " * 50
    assert [(x, text[a:b]) for x, a, b, _ in licenses.Notices().search(text)] == [(name, notice)]


def test_secret_patterns_keep_their_base_and_add_structure():
    def length(n):
        return bytes([n]) if n < 128 else b"\x82" + n.to_bytes(2, "big")

    def element(tag, content):
        return bytes([tag]) + length(len(content)) + content

    key = element(0x30, element(2, b"\0") + b"".join(element(2, bytes([k + 1] * 40)) for k in range(8)))
    whole, broken = base64.b64encode(key).decode(), base64.b64encode(key[:-1] + b"").decode()
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    assert [s[2] for s in secrets.secret_spans(f"x {whole} y")] == ["key"]
    assert secrets.secret_spans(f"x {broken} y") == []
    assert [s[2] for s in secrets.secret_spans(f"x {key.hex()} y")] == ["hex", "key"]
    for lines in ("\n", "\\n", "\\r\\n", "\\\\n"):  # as in a key file, in JSON, and in JSON within JSON
        block = lines.join(["-----BEGIN PRIVATE KEY-----", *(whole[k : k + 64] for k in range(0, len(whole), 64)), "-----END PRIVATE KEY-----"])
        assert secrets.redacted(f'{{"private_key": "{block}{lines}"}}') == f'{{"private_key": "[secret]{lines}"}}'
    assert secrets.redacted(f"KEY='\\n{whole}\\n'") == "KEY='\\n[secret]\\n'"
    for size in (5, 40):  # a short key and one whose length takes more bytes
        small = element(0x30, element(2, b"\0") + b"".join(element(2, bytes([k + 1] * size)) for k in range(8)))
        assert secrets.key_start("n" + base64.b64encode(small).decode()) == 1
    assert secrets.key_start("n" + base64.b64encode(b"openssh-key-v1\0" + b"\0\0\0\4none" * 2 + bytes(4) + b"\0\0\0\1" + bytes(60)).decode()) == 1
    assert [s[2] for s in secrets.secret_spans(f"see {head}.abcdef.ghijkl")] == ["token"]
    assert secrets.secret_spans("secret:token: abcdefg, PASSWORD = 'hunter2x'") == [(23, 43, "assign")]
    assert secrets.redacted("a token=abcdef b") == "a [secret] b"
    assert secrets.secret_spans(None) == secrets.secret_spans("") == []


def test_edit_distance_and_likeness():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(2)
    for _ in range(500):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in "ab")
        assert piecewise.edit_distance(a, b) == plain(a, b)
    text = " ".join(str(rng.random()) for _ in range(300))
    own = piecewise.piecewise_hash(text)
    assert piecewise.likeness(own, piecewise.piecewise_hash(text[:3000] + "!" + text[3000:])) > 0.8
    assert piecewise.likeness(own, piecewise.piecewise_hash(" ".join(str(rng.random()) for _ in range(300)))) < 0.2
    assert piecewise.likeness(piecewise.piecewise_hash(None), piecewise.piecewise_hash("")) == 1


def test_a_replaced_half_shows_behind_repeated_lines():
    rng = random.Random(11)
    ends = [" ".join(str(rng.random()) for _ in range(500)) for _ in "ab"]
    for _ in range(60):
        line = "".join(rng.choices("abcdefgh ", k=50))
        own, other = (piecewise.piecewise_hash(f"{line}\n" * 200 + end).split(":")[1] for end in ends)
        assert piecewise.edit_distance(own, other) > 10


def test_string_kernel_counts_gapped_subsequences():
    def plain(a, b):
        places = [list(itertools.combinations(range(len(x)), 3)) for x in (a, b)]
        return sum(toxicity.DECAY ** (i[-1] - i[0] + j[-1] - j[0] + 2) for i in places[0] for j in places[1] if [a[x] for x in i] == [b[x] for x in j])

    for a, b in (("idiot", "idiot"), ("id*iot", "idiot"), ("abcabc", "cabac"), ("abc", "xyz")):
        assert toxicity.kernel(toxicity._coded([a]), toxicity._coded([b]))[0] == pytest.approx(plain(a, b), rel=1e-5)
    assert "idiot" in toxicity.text_words("you i d i o t ok")


def test_grammar_gives_back_the_ids_from_any_point():
    rng = np.random.default_rng(4)
    ids = np.concatenate([np.append(rng.choice([5, 6, 7, 8], rng.integers(0, 60)), grammar.END) for _ in range(200)]).astype(np.uint32)
    for symbols in (ids, np.full(1001, 9, np.uint32), ids[:1], ids[:0]):
        packed, rules, lengths = grammar.compress(symbols)
        assert (grammar.expand(packed, rules) == symbols).all() and len(packed) <= len(symbols)
        for start, n in ((0, 5), (17, 100), (len(symbols) - 1, 1)):
            assert (grammar.expand_range(packed, rules, lengths, start, n) == symbols[start : start + n]).all()


def test_patterns_hold_every_piece_and_little_air():
    rng = random.Random(3)
    for n in (0, 1, 7, 300):
        sizes = [min(128, int(rng.lognormvariate(3.5, 1)) + 1) for _ in range(n)]
        counts, packed = {k: sizes.count(k) for k in set(sizes)}, {}
        found = packing.patterns(counts)
        for pattern, uses in found:
            assert sum(size * k for size, k in pattern.items()) <= packing.BINS
            for size, k in pattern.items():
                packed[size] = packed.get(size, 0) + k * uses
        assert packed == counts
        assert sum(uses for _, uses in found) <= 1.05 * sum(sizes) / packing.BINS + 2


def test_merging_runs_knows_what_neighbours_share():
    rng = random.Random(5)
    runs = [sorted((bytes(rng.choices(b"ab", k=rng.randint(1, 9))), 0, k) for k in range(rng.randint(0, 60))) for _ in range(5)]
    out = list(suffixes.merged([suffixes.unpacked(suffixes.packed(r)) for r in runs]))
    assert [x[2][0] for x in out] == sorted(key for run in runs for key, _, _ in run)
    for (_, _, (a, _, _)), (shared, _, (b, _, _)) in itertools.pairwise(out):
        assert shared == next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def test_every_hundred_bytes_hold_a_chosen_place():
    data = random.Random(6).randbytes(5000) + b"ab" * 400 + b"x" * 300
    places = set(repeats.chosen_places(data)[0].tolist())
    assert all(any(k in places for k in range(a, a + repeats.BEFORE + 1)) for a in range(len(data) - repeats.LENGTH + 1))


@pytest.mark.parametrize("together", [1, 100_000])
def test_stretches_are_found_wherever_a_passage_stands(monkeypatch, together):
    """Made-up texts of few letters, zero bytes among them, that share passages in different surroundings."""
    monkeypatch.setattr(repeats, "TOGETHER", together)
    chance = random.Random(5)
    passages = ["".join(chance.choices("ab\0", k=n)) for n in (40, 90, 150, 260)]
    texts = ["".join(chance.choice(passages) if chance.random() < 0.6 else "".join(chance.choices("ab\0", k=chance.randint(1, 90))) for _ in range(6)) for _ in range(60)]
    texts += [texts[3], "", passages[2], passages[2] * 2]
    seen, want = set(), {}
    for k, text in enumerate(texts):
        gone = set()
        for a in range(len(text) - repeats.LENGTH + 1):
            string = text[a : a + repeats.LENGTH]
            if string in seen:
                gone.update(range(a, a + repeats.LENGTH))
            seen.add(string)
        if gone:
            want[k] = gone
    places = [repeats.chosen_places(x.encode())[0].tolist() for x in texts]
    rows = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), pa.array(places, pa.list_(pa.int32()))], ["id", "text", "places"])
    runs = [x.select(["run", "owners", "found"]) for x in repeats._runs(1)(iter([rows]))]
    found = {}
    for batch in repeats._merge(iter(runs)):
        for k, _, start, end in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            found.setdefault(k, set()).update(range(start, end))
    assert found == want
