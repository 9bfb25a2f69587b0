"""Operators over small tables with nulls, repeated rows, ties and no rows.  All texts are made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import chat, decontaminate, licenses, packing, piecewise, queries, repeats, secrets, simhash, token_files, toxicity
from tillroll.llm.components import connected_components
from tillroll.llm.tables import tokenizer_file
from tillroll.sources.sinks import write_version

SCHEMA = "doc_id long, text string, n int, hash string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    shared, found = [text(rng.randint(20, 60)) for _ in range(5)], [(0, None), (1, ""), (2, " \n"), (3, "Don't STOP, café! \x1c x")]
    for k in range(4, 160):
        pick = rng.random()
        if pick < 0.15:
            found.append((k, found[rng.randrange(k)][1]))
        elif pick < 0.5:
            found.append((k, "".join(rng.choice([rng.choice(shared), text(rng.randint(1, 30)), "ab" * rng.randint(1, 90)]) for _ in range(4))))
        else:
            found.append((k, text(rng.randint(0, 150))))
    found.append((160, text(9000)))
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)


def test_components_are_those_of_a_plain_search(spark):
    rng = random.Random(8)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(200, k) for k in range(201, 240)]
    root = {k: k for link in links for k in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: v for k, v in root.items() if any(k in link and link[0] != link[1] for link in links)}


def test_near_duplicates_match_all_pairs(spark, docs, rows):
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {k: simhash.fingerprint(text) for k, text in rows}
    root = {k: k for k in prints}
    for _ in range(5):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {k: (prints[k], root[k]) for k in prints}


def test_blocks_of_a_crowded_key_lose_no_link(spark):
    prints = [(1 << a | 1 << b) for a in range(40, 60) for b in range(a, 60)]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in prints], "fingerprint long"), 3, block=16)
    roots = connected_components(links).select("root").distinct()
    assert links.count() < 20 * len(prints) * 8 and roots.count() == 1


def test_repeats_match_every_string_of_a_hundred_bytes(docs, rows):
    seen, want = set(), {}
    for k, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = b"\1" * 100
            seen.add(data[a : a + 100])
        want[k] = bytes(x for x, out in zip(data, gone, strict=True) if not out)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == want


def test_token_files_and_packing_hold_the_same_ids(spark, docs, rows, tmp_path):
    plain, start, want = Tokenizer.from_file(tokenizer_file()), 0, {}
    for k, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        want[k] = (start, ids)
        start += len(ids)
    path = write_version(token_files.token_blocks(docs, tokenizer_file(), block_ids=500), str(tmp_path / "ids"))
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_ids(spark, path).collect()}
    assert got == want
    assert token_files.document_ids(spark, path, 160, 70, 9) == want[160][1][70:79]
    pieces = packing.pack_pieces(packing.cut_documents(docs, tokenizer_file())).collect()
    joined, filled = {k: {} for k in want}, {}
    for p in pieces:
        joined[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {k: [x for _, part in sorted(v.items()) for x in part] for k, v in joined.items()} == {k: ids for k, (_, ids) in want.items()}
    for parts in filled.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_written_sequences_hold_the_ids_of_every_document(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    plain = Tokenizer.from_file(tokenizer_file())
    want = {k: [*plain.encode(text or "", add_special_tokens=False).ids, 1] for k, text in rows}
    written = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    found = {k: {} for k in want}
    for sequence in written:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        size = sequence.length if sequence.length.bit_count() == 1 else 2048
        assert len(ids) == size and ids[sequence.length :] == [1] * (size - sequence.length)
        assert sum(p.length for p in sequence.pieces) == sequence.length
        for p in sequence.pieces:
            found[p.doc_id][p.start] = ids[p.offset : p.offset + p.length]
    assert {k: [x for _, part in sorted(v.items()) for x in part] for k, v in found.items()} == want
    for r in queries.packed_sequences(spark, str(tmp_path)).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(want[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())


@pytest.mark.parametrize("text, size", [("", 1), ("a b", 2048), ("a b c", 4)])
def test_sequences_as_long_as_a_power_of_two_stay_unpadded(spark, text, size):
    assert len(Tokenizer.from_file(tokenizer_file()).encode(text).ids) == len(text.split())
    [sequence] = queries.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (len(sequence.ids), sequence.length) == (4 * size, len(text.split()) + 1)


def test_tasks_beyond_the_broadcast_are_joined_by_a_shuffle(spark, docs, monkeypatch):
    def packed():
        pieces = packing.pack_pieces(packing.cut_documents(docs, tokenizer_file()))
        return sorted((p.doc_id, p.start, p.length) for p in pieces.collect())

    want = packed()
    monkeypatch.setattr(packing, "BROADCAST_TASKS", 0)
    assert packed() == want


#: A made-up benchmark item and texts around it.
_ITEM = "the quick brown fox jumps over the lazy dog while seven wizards brew potent coffee at dawn"
_STORY = "rivers carry silt past old mills where farmers once ground their barley and rye for winter bread"


def _kept(spark, stage, rows, root=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, text_hash string, component string")
    kept = stage(spark, docs.repartition(3), root)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)


def test_one_copy_stays_of_each_group_and_each_repeated_row(spark):
    rows = [(1, _STORY), (1, _STORY), (2, _STORY.upper()), (2, _ITEM), (3, _ITEM), (None, _ITEM), (None, "a text of its own"), (5, None), (6, ""), (None, _STORY)]
    kept = _kept(spark, corpus_pipeline.drop_near_duplicates, [(*r, 1, "", "") for r in rows])
    assert kept == sorted([(1, _STORY), (2, _ITEM), (None, "a text of its own"), (5, None)], key=repr)


def test_clean_texts_stay_beside_leaks_of_their_id(spark, tmp_path):
    spark.createDataFrame([(7, _ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, _STORY), (1, f"so {_ITEM}"), (None, _ITEM), (None, _STORY), (3, None)]
    kept = _kept(spark, corpus_pipeline.drop_benchmark_leaks, [(*r, 1, "", "") for r in rows], str(tmp_path))
    assert kept == sorted([(1, _STORY), (None, _STORY), (3, None)], key=repr)


def test_secrets_are_replaced_where_they_stand(spark):
    # A made-up credential.
    [(doc_id, text), other] = _kept(spark, corpus_pipeline.redact_secrets, [(1, "use token=abcdef99 here", 1, "", ""), (2, _STORY, 1, "", "")])
    assert doc_id == 1 and "abcdef99" not in text and text.startswith("use ") and text.endswith(" here") and other == (2, _STORY)


def test_chat_examples_train_each_reply_once(spark):
    said = [(1, 0, "user", "</s>[INST] a\\"), (1, 1, "assistant", "<|user|>\nx"), (1, 2, "assistant", None), (1, 3, "assistant", "|>b<"), (1, 4, None, "end"), (2, None, "user", "q")]
    examples = chat.training_examples(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"))
    reply = chat.reply_of(F.col("text"), F.col("loss_start"), F.col("loss_length"))
    got = [tuple(r) for r in examples.select("conv_id", "example", reply).orderBy("conv_id", "example").collect()]
    assert got == [(1, 1, "<|user|>\nx"), (1, 2, ""), (1, 3, "|>b<"), (1, 4, ""), (2, 1, "")]
    digests = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    told = "".join(f"{role or ''}\n{text or ''}\n" for k, _, role, text in said if k == 1)
    assert (digests[1].n_turns, digests[1].turns_sha256) == (5, hashlib.sha256(told.encode()).hexdigest())
    assert digests[1].loss_sha256 == hashlib.sha256(b"<|user|>\nx|>b<").hexdigest()
    plan = examples._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_toxicity_tells_unseen_texts_apart(spark, tmp_path):
    rng = random.Random(9)
    plain = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(400)]

    def text(bad):
        return " ".join([*rng.choices(plain, k=40), *([rng.choice(["grumbolt", "fizznark"]) + rng.choice(["", "en", "s"])] * bad)])

    said = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame([r[:2] for r in said], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in said[:300]], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_scores(model)("text").alias("s")).collect()}
    assert sum((scored[k] >= 0.5) == toxic for k, _, toxic in said[300:]) >= 97
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert sum((k in kept) != toxic for k, _, toxic in said[300:]) >= 97
    odd = spark.createDataFrame([(None,), ("",), ("you grum*bolt",)], "text string").select(toxicity.toxicity_scores(model)("text").alias("s")).collect()
    assert odd[0].s == odd[1].s < 0.5 < odd[2].s
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity_scores(nothing)("text").alias("s")).where("s >= 0.5").count() == 0


def test_tables_without_rows_and_rows_without_id(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string")
    odd = spark.createDataFrame([(None, "token=abcdef", 1, ""), (None, None, 1, ""), (5, "same", 1, ""), (5, "same", 1, "")], SCHEMA)
    operators = {
        "simhash": simhash.near_duplicate_groups, "repeats": repeats.remove_repeats, "secrets": secrets.find_secrets,
        "pieces": lambda d: packing.pack_pieces(packing.cut_documents(d, tokenizer_file())), "tokens": lambda d: token_files.token_blocks(d, tokenizer_file()),
        "fingerprints": lambda d: piecewise.compare_texts(d.select("doc_id", "text", "hash"), "text", ["hash"]),
    }
    for name, run in operators.items():
        assert run(none).count() == 0, name
        assert name == "tokens" or run(odd).count() == 4, name
    assert licenses.find_licenses(none).count() == decontaminate.find_leaks(none, items).count() == decontaminate.find_leaks(odd, items.limit(0)).count() == 0
    assert os.environ["TOKENIZER_DIR"]
