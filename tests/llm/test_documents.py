"""The operators on small documents made up for these tests, against brute-force versions."""

from __future__ import annotations

import binascii
import collections
import dataclasses
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cohortkit.llm import (decontamination, katz, line_dedup, packing, quality, repeats, simhash, substring_dedup,
                           suffix_dedup, token_totals)

SCHEMA = "doc_id long, text string, lang string, source string, row string, key string, words int"


def documents(seed: int = 3) -> list[tuple]:
    """Invented texts with copies, shared passages, odd characters, nulls, repeated rows and a hot source."""
    draw = random.Random(seed)
    vocabulary = ["the", "of", "é", "Ünder", "x", "a#b", "日本", "42"] + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(n))
    shared = [text(40) for _ in range(4)]
    texts = [text(draw.randrange(90)) + draw.choice(shared + [""]) + text(draw.randrange(30)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[5] + " more", shared[0], None, "", " \n\t ", "one", "same " * 400, "same " * 401,
              text(3000) + shared[1], "a\nb c\nd\n\na\nb c\nd\ne"]
    rows = [(i, t, "en", None if i % 9 == 0 else "hot", "r", "k", 1) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[3], None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def cut(rows, split, join, size):
    """What the passage operators must return: units, removed units and a hash of the rest, for each row."""
    units = [(i, split((t or "").encode())) for i, t, *_ in rows]
    window = lambda u, k: join(u[k:k + size]) if isinstance(u, bytes) else tuple(u[k:k + size])
    first: dict = {}
    for i, u in units:
        for k in range(len(u) - size + 1 if i is not None else 0):
            first[window(u, k)] = min(i, first.get(window(u, k), i))
    out = []
    for i, u in units:
        gone = set()
        for k in range(len(u) - size + 1 if i is not None else 0):
            if first[window(u, k)] < i:
                gone.update(range(k, k + size))
        kept = [u[k:k + 1] for k in range(len(u)) if k not in gone]
        rest = b"".join(kept) if isinstance(u, bytes) else b" ".join(w[0] for w in kept)
        out.append((i, len(u), len(gone), hashlib.sha256(rest).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("group_units", [None, 60])
@pytest.mark.parametrize("kind", ["words", "bytes"])
def test_shared_passages_go(docs, rows, kind, group_units):
    units, match = {"words": (substring_dedup.WORDS, substring_dedup.match_groups),
                    "bytes": (suffix_dedup.BYTES, suffix_dedup.match_block)}[kind]
    if group_units:
        units = dataclasses.replace(units, group_units=group_units)
    got = repeats.cut_repeats(docs, units, match).collect()
    found = sorted([(r.doc_id, r.n_units, sum(s.end - s.start for s in r.spans), hashlib.sha256(r.kept).hexdigest())
                    for r in got], key=str)
    assert found == cut(rows, units.split, units.join, units.window)


def test_large_groups_are_split_by_anchor(spark):
    """Ten invented passages stand in one document, and each of them in another one, too."""
    draw = random.Random(1)
    passages = ["".join(draw.choices("abcdefgh", k=60)) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(["".join(passages), *passages])), "doc_id long, text string")
    units = dataclasses.replace(suffix_dedup.BYTES, group_units=180)
    shared = repeats.shared_anchors(docs, units).collect()
    assert {(r.first_id, r.n) for r in shared} == {(0, 2)} and len({r.anchor for r in shared}) == len(shared) >= 10
    pieces = repeats.shared_pieces(docs, repeats._compressed(docs), units).collect()
    assert {r.doc_id for r in pieces} == set(range(11)) and {r.route for r in pieces} == {r.anchor for r in shared}


def test_groups_are_compared_a_few_at_a_time():
    routes = [1, 1, 2, 3, 3, 3, 4, 9]
    pieces = pa.table({"route": routes, "piece": pa.array([b"x" * 10] * len(routes), pa.binary())})
    parts = [part.column("route").to_pylist() for part in repeats.whole_groups(pieces, 25)]
    assert parts == [[1, 1], [2], [3, 3, 3, 4], [9]]


def test_difference_cover_ranks_follow_the_text():
    text = np.frombuffer(b"abcabcabcabdabcabcabcabd" * 9 + b"xyz", np.uint8)
    starts = np.arange(len(text) - 50)
    docs = np.arange(len(text)) // 24
    want = [i for i in starts if any(docs[j] < docs[i] and (text[j:j + 50] == text[i:i + 50]).all() for j in starts)]
    assert suffix_dedup.repeats_earlier(text, starts, docs).tolist() == want
    eight = np.ndarray(len(text) + 58, ">u8", text.tobytes() + bytes(66), strides=(1,)).astype(np.uint64)
    ranks = suffix_dedup.cover_ranks(eight, len(text), 50)[0]
    cover = [i for i in starts if i % 3]
    assert sorted(cover, key=lambda i: (ranks[i], i)) == sorted(cover, key=lambda i: (text[i:i + 50].tobytes(), i))


@pytest.mark.parametrize("seed", range(6))
def test_blocks_of_copies_and_near_copies(seed):
    """Invented bytes over small and large alphabets, with passages of about one window that other documents share."""
    draw = random.Random(seed)
    letters = b"ab" if seed % 2 else bytes(range(97, 123))
    text = lambda n: bytes(draw.choices(letters, k=n))
    shared = [text(n) for n in (49, 50, 51, 700, 1500)]
    texts = [text(draw.randrange(60)) + draw.choice(shared) + text(draw.randrange(60)) + draw.choice(shared) for _ in range(40)]
    texts += [texts[3], texts[3], texts[4][:-1], b"a" * 900, b"a" * 901]
    docs = [draw.randrange(30) for _ in texts]
    pieces = pa.table({"route": [0] * len(texts), "doc_id": docs, "text_hash": list(range(len(texts))), "start": [7] * len(texts),
                       "piece": pa.array(texts, pa.binary())})
    first: dict = {}
    for doc, t in zip(docs, texts):
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(doc, first.get(t[k:k + 50], doc))
    want = [(i, k + 7) for i, (doc, t) in enumerate(zip(docs, texts)) for k in range(len(t) - 49) if first[t[k:k + 50]] < doc]
    got = [(key, k) for _, key, start, end in suffix_dedup.match_block(pieces) for k in range(start, end - 49)]
    assert sorted(got) == want


def test_rule_ledger_measures(docs, rows):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    want = []
    for i, text, *_ in rows:
        words = word.findall(text or "")
        lines = [line for line in (text or "").split("\n") if word.search(line)]
        runs = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        want.append((i, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                     len(lines) - len(set(lines)), len(again)))
    ledger = quality.rule_ledger(docs)
    got = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    kept = quality.keep_quality(docs)
    assert kept.columns == docs.columns
    assert kept.count() == ledger.where(quality.passes()).count()
    rescued = {r.rule: r.n_rescued for r in quality.ablations(ledger).collect()}
    only = quality.rule_mask(("few_words",))
    assert rescued["few_words"] == ledger.where(f"failed_bits = {only}").count()


def test_simhash_groups(docs, rows):
    def plain(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [(i, plain(t)) for i, t, *_ in rows]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[b] for b, (_, y) in enumerate(prints) if (x ^ y).bit_count() <= 3) for _, x in prints]
    name = lambda a: min((i for b, (i, _) in enumerate(prints) if group[b] == group[a] and i is not None), default=None)
    want = sorted([(i, x, name(a)) for a, (i, x) in enumerate(prints)], key=str)
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted([(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got], key=str) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    first = {min((i for b, (i, _) in enumerate(prints) if group[b] == g and i is not None)) for g in group}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first)


def test_one_row_is_left_of_near_duplicates_without_ids(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (None, "p q r s"), (4, "k l m n"), (4, "k l m n"), (None, "k l m n")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(4, "k l m n"), (None, "a b c d"), (None, "p q r s")]


def test_near_duplicates_meet_without_broadcasts(docs):
    found = simhash.fingerprints(docs)
    for frame in (simhash.close_pairs(found), simhash.near_duplicate_groups(docs), simhash.drop_near_duplicates(docs)):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()


def test_lines_go_with_their_later_windows(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\n\ny", "a\nb\nz", "p\nq\nr\np\nq\nr", None, "a\nb\nc"]
    done = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.text for r in done.collect()} == {0: texts[0], 1: "x\n\ny", 2: texts[2], 3: "p\nq\nr", 4: None}


def test_copies_of_short_texts_go_as_a_whole(spark):
    texts = ["a b", "a b\nc", "a b", "\na b\nc", "a b\nc\nd", "c", " "]
    done = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.text for r in done.collect()} == {i: texts[i] for i in (0, 1, 4, 5, 6)}


def test_benchmark_windows(spark, docs, rows, monkeypatch):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()) for _, t, *_ in rows[:8]]
    near = words[2][:5] + words[2][6:14]
    items = [(0, " ".join(words[0][:25])), (1, "; ".join(words[1][5:15])), (2, " ".join(near)), (3, None), (4, "!"),
             (5, "ONE"), (None, " ".join(words[4][:11]))]
    for block in (1 << 20, 30):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
        by_id = {r.doc_id: r for r in found.collect()}
        assert found.count() == len(rows)
        for i, text, *_ in rows:
            own = decontamination.index_words(text)
            hit = set()
            for _, item in items:
                parts = decontamination.index_words(item)
                n = min(10, len(parts))
                windows = {tuple(parts[k:k + n]) for k in range(len(parts) - n + 1)} if n else set()
                hit |= {j for k in range(len(own) - n + 1) if tuple(own[k:k + n]) in windows for j in range(k, k + n)}
            assert (by_id[i].n_words, by_id[i].n_hit) == (len(own), len(hit))
        assert "0" in by_id[0].item_ids and "2" in by_id[2].near_item_ids and "2" not in by_id[2].item_ids


def test_packing_covers_every_token_without_padding(docs, rows):
    pieces = packing.pack_documents(docs, size=64, group_tokens=3000).collect()
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.token_ids) // 4))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts[:-1]]).tolist()
        total = sum(n for _, n in parts)
        assert total <= 64 and total & (total - 1) == 0
    long = max(rows, key=lambda r: len(r[1] or ""))[0]
    joined = b"".join(bytes(p.token_ids) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == long)
    from cohortkit.llm.tokens import encoder, tokenizer_folder
    ids = np.frombuffer(joined, "<u4").tolist()
    assert encoder(tokenizer_folder()).decode(ids[:-1]) == dict((r[0], r[1]) for r in rows)[long]
    assert ids[-1] == packing.END_ID


def test_backoff_model_is_normalised(spark, docs, rows):
    assert katz.is_held_out(7) == (binascii.crc32(b"7") % 5 == 1)
    scores = katz.score_documents(docs)
    assert scores.count() == len(rows)
    assert scores.where("score > 0 or score is null or isnan(score)").count() == 0
    bigrams = {a: dict(enumerate([1, 1, 2, 9][:a + 1])) for a in range(4)} | {5: {3: 80}}
    times = collections.Counter(n for following in bigrams.values() for n in following.values())
    factors = katz.discounts([times[r] for r in range(1, katz.DISCOUNTED + 2)])
    base = [0.4, 0.3, 0.1, 0.05, 0.15]
    for following in bigrams.values():
        n = np.array(list(following.values()))
        kept = katz.kept(n, factors)
        seen = sum(base[i] for i in following)
        total, weight = katz.backoff(n.sum(), (n - kept).sum(), seen, 1.0)
        assert (kept / total).sum() + weight * (1 - seen) == pytest.approx(1)
        assert weight > 0


def test_backoff_scores_tell_all_words_apart(spark, monkeypatch):
    monkeypatch.setattr(katz, "RANGE_TOKENS", 4000)
    draw = random.Random(5)
    # Invented texts with far more different words than occur often, in an order that repeats.
    words = [f"w{i}" for i in range(9000)]
    texts = [" ".join(words[k:k + 30] + draw.choices(words[:50], k=9)) for k in draw.choices(range(8970), k=900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = katz.score_documents(docs.repartition(5))

    tokens = {i: [*t.split(), ""] for i, t in enumerate(texts)}
    train = [t for i, t in tokens.items() if not katz.is_held_out(i)]
    count = collections.Counter(w for t in train for w in t)
    pairs = collections.Counter(p for t in train for p in zip(["", *t], t))
    times = collections.Counter(pairs.values())
    factor = dict(enumerate(katz.discounts([times[r] for r in range(1, katz.DISCOUNTED + 2)]), 1))
    mass = sum(count.values()) + 0.5 * (len(count) + 1)
    frequency = lambda w: (count[w] + 0.5) / mass
    following = collections.defaultdict(dict)
    for (a, b), n in pairs.items():
        following[a][b] = n * factor.get(n, 1)

    def probability(a, b):
        if a not in following:
            return frequency(b)
        left = count[a] - sum(following[a].values())
        total = count[a] + (left < 1e-9)
        if b in following[a]:
            return following[a][b] / total
        return max(left, left < 1e-9) / total / (1 - sum(map(frequency, following[a]))) * frequency(b)

    assert len(count) > 5000
    for r in scores.collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in count for w in t), sum(count.values()))
        assert r.base_score == pytest.approx(sum(np.log10(frequency(w)) for w in t))
        assert r.score == pytest.approx(sum(np.log10(probability(a, b)) for a, b in zip(["", *t], t)))


def test_token_totals_count_each_batch_once(spark, docs, tmp_path):
    store = str(tmp_path)
    counts = token_totals.count_tokens(docs).cache()
    total = lambda: token_totals.token_totals(spark, store).groupBy().sum("documents", "tokens").first()[:]
    tokens = counts.groupBy().sum("tokens").first()[0]
    assert token_totals.commit_batch(store, "first", token_totals.signed_changes(None, counts))
    assert not token_totals.commit_batch(store, "first", token_totals.signed_changes(None, counts))
    assert total() == (counts.count(), tokens)
    some = counts.where("doc_id < 5")
    more = some.selectExpr("doc_id", "source", "lang", "tokenizer", "tokens + 2 as tokens")
    token_totals.commit_batch(store, "revised", token_totals.signed_changes(some, more))
    assert total() == (counts.count(), tokens + 10 + 4 * (counts.where("doc_id = 3").count() - 1) // 2)
    token_totals.commit_batch(store, "deleted", token_totals.signed_changes(
        counts.where("doc_id >= 5 or doc_id is null").unionByName(more), None))
    assert token_totals.token_totals(spark, store).count() == 0


def test_empty_tables(empty, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (quality.keep_quality(empty), line_dedup.drop_repeated_lines(empty), simhash.drop_near_duplicates(empty),
               decontamination.drop_contaminated(empty, items), packing.pack_documents(empty),
               substring_dedup.dedup_passages(empty), suffix_dedup.dedup_bytes(empty), katz.score_documents(empty)):
        assert df.count() == 0
