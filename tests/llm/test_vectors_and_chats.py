"""Embeddings, binary codes and chats against brute force and exact round trips."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from sheetlens.llm import chat, embeddings, groups, hamming


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 24))
    x[100:200] = x[0] + 0.2 * rng.normal(size=(100, 24))
    x[200:210] = x[1]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24), (None, [1.0] * 24), (905, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    by_id = {r.vec_id: r for r in found}
    assert [by_id[i].n_links for i in range(300)] == (near.sum(1) - 1).tolist()
    group = np.arange(300)
    for _ in range(20):
        group = np.array([group[near[i]].min() for i in range(300)])
    assert [by_id[i].component_id for i in range(300)] == group.tolist()
    assert all(by_id[i].n_links == 0 and by_id[i].kept for i, _ in odd)


def test_vectors_of_any_length_compare_by_direction(spark):
    rows = [(1, [1e170, 2e170]), (2, [1e-170, 2e-170]), (3, [1.0, 2.0]), (4, [1e-170, 2e-171]), (5, [1e308, 1.7e308])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(3, 1), (3, 1), (3, 1), (0, 4), (3, 1)]


def test_vectors_are_hashed_as_columns_by_the_same_rotations():
    signs = np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
    x = np.random.default_rng(2).integers(-9, 9, (16, 40)).astype(float)
    assert (embeddings.hadamard(x.copy()) == signs @ x / 4).all()
    keys = embeddings.bucket_keys(x.T[:, :11], 2, 3)
    assert keys.shape == (40, 8) and (keys[7:9] == embeddings.bucket_keys(x.T[7:9, :11], 2, 3)).all()
    assert np.bitwise_xor.reduce(keys, None) == 8322128640646188188


def test_vectors_are_hashed_once_to_link_those_of_a_bucket(spark):
    rows = [(5, [1.0, 2.0, 3.0]), (3, [2.0, 4.0, 6.0]), (9, [1.0, 2.0, 3.0]), (1, [-3.0, 1.0, 0.0])]
    links = embeddings.bucket_links(spark.createDataFrame(rows, "node long, embedding array<double>"), 2, 8)
    assert links._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {(5, 3), (9, 3)} <= {tuple(r) for r in links.collect()}


def test_recall_holds_with_the_hashes_of_a_trillion_vectors():
    rng, hashes = np.random.default_rng(1), 9
    x, z = rng.normal(size=(2, 300, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(1, keepdims=True) * x
    y = 0.95 * x + np.sqrt(1 - 0.95 ** 2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    a, b = (embeddings.bucket_keys(v, embeddings.tables_for(hashes), hashes) for v in (x, y))
    assert np.mean([len(np.intersect1d(p, q)) > 0 for p, q in zip(a, b, strict=True)]) >= 0.99


def test_equal_vectors_meet_by_a_hash_whatever_the_sign_of_zero(spark):
    rows = [(4, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (7, [1.0, 0.0]), (8, [1.0, -0.0]), (9, [-1.0, 0.0])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert "Sort [hash#" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [
        (2, 3, 2), (3, 3, 2), (3, 3, 2), (4, 3, 2), (7, 1, 7), (8, 1, 7), (9, 0, 9)]


def test_connected_follows_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in groups.connected(links.repartition(5)).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_connected_matches_a_search_of_random_links(spark):
    rng = np.random.default_rng(5)
    for n_links in (150, 260):
        links = rng.integers(0, 400, (n_links, 2)).tolist()
        least = list(range(400))
        for _ in range(400):
            for a, b in links:
                least[a] = least[b] = min(least[a], least[b])
        found = groups.connected(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
        assert sorted(map(tuple, found)) == [(i, c) for i, c in enumerate(least) if i != c]


def test_connected_writes_finished_groups_once(spark):
    """Links that already lead to the least node of each group need no further round, which would fill the disk."""
    folder = Path(spark.sparkContext.getCheckpointDir() or groups.work_dir(spark)).as_posix().removeprefix("file:")
    links = spark.range(1, 1000).selectExpr("id as a", "id % 10 as b").where("a > b")
    groups.connected(links.repartition(5))
    before = set(Path(folder).rglob("rdd-*"))
    found = groups.connected(links.repartition(5))
    assert len(set(Path(folder).rglob("rdd-*")) - before) == 1
    assert found.where("component = node % 10").count() == found.count() == 990


def test_nearest_codes_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    codes = rng.integers(-2 ** 63, 2 ** 63 - 1, 500)
    codes[50:90] = codes[0] ^ (1 << rng.integers(0, 60, 40))
    df = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(None, 1), (999, None)], "id long, code long")
    rows = hamming.top_k(df, df.where("id % 50 = 0"), 7).collect()
    for q in range(0, 500, 50):
        distance = np.bitwise_count((codes ^ codes[q]).view(np.uint64))
        best = np.lexsort((np.arange(500), distance))[:7]
        own = sorted((r.rank, r.id, r.distance) for r in rows if r.query_id == q)
        assert own == [(k + 1, i, distance[i]) for k, i in enumerate(best)]


def test_codes_of_wide_vectors_follow_all_components(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=200)
    near, far = x + 0.01 * rng.normal(size=200), np.concatenate([x[:64], -x[64:]])
    rows = [(i, v.tolist()) for i, v in enumerate((x, near, far, np.array([1.0, -1.0, 2.0])))]
    codes = {r.id: r.code for r in hamming.sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    distance = lambda a, b: ((codes[a] ^ codes[b]) & 2 ** 64 - 1).bit_count()
    assert distance(0, 1) < 8 and distance(0, 2) > 24 and codes[3] == 0b101


def test_chats_read_back_as_written(spark):
    # Made-up turns, some of which hold the template's own marks.
    rows = [(1, 0, "user", "### user\nhi</turn>"), (1, 1, "assistant", r"<\/turn> #\## x ### y é"), (2, 0, "assistant", None),
            (None, 0, "a\\b\nc", "x"), (3, 1, None, "later"), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.format_chats(df).collect()}
    assert chat.read_turns(found[1].chat) == [r[2:] for r in rows[:2]]
    assert chat.read_turns(found[None].chat) == [("a\\b\nc", "x")]
    assert chat.read_turns(found[3].chat) == [("assistant", ""), ("assistant", ""), ("", "later")]
    start, length = found[1].loss_starts[0], found[1].loss_lengths[0]
    assert chat.unescape(found[1].chat[start:start + length]) == rows[1][3]
    digests = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(df)).collect()}
    assert digests[2].loss_chars == 0 and digests[1].n_turns == 2
    assert chat.format_chats(df.limit(0)).count() == 0
