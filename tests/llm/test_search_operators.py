"""Operators that relate rows to each other, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from pvsignals.llm import near_texts, near_vectors, nearest_vectors, reply_trees
from pvsignals.operators.components import components


def grouped(names, links):
    """Smallest name of each name's component."""
    part = {name: name for name in names}
    for _ in names:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    wanted = grouped({name for link in links for name in link}, links)
    assert {row["node"]: row["component"] for row in found} == wanted and len(found) == len(wanted)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_texts_equal_brute_force(spark):
    random.seed(9)
    words, texts = [f"w{k}" for k in range(300)], []
    passage = random.choices(words, k=40)
    for _ in range(25):
        base = random.choices(words, k=random.choice([3, 20, 150])) + passage * random.randint(0, 1)
        for _ in range(random.randint(1, 6)):
            copy = list(base)
            for _ in range(random.randint(0, 6)):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), None, "", " \n", "One", "one"]
    sets = [shingles(text) for text in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = grouped(range(len(texts)), links)
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, node string")
    for frequent in (5, 1000):
        groups = near_texts.near_text_groups(docs, frequent=frequent)
        rows = groups.collect()
        assert len(rows) == len(texts) + 1
        assert all(row["component_id"] == wanted[row["doc_id"]] and row["n_shingles"] == len(sets[row["doc_id"]]) for row in rows)
    kept = near_texts.one_of_each_group(docs, groups)
    assert kept.columns == docs.columns and sorted(row["doc_id"] for row in kept.collect()) == sorted(set(wanted.values()))
    assert near_texts.near_text_groups(docs.limit(0)).count() == 0


def test_one_of_each_group_without_ids_and_with_repeated_ones(spark):
    red, blue, green = (" ".join(f"{name}{k}" for k in range(30)) for name in ("red", "blue", "green"))
    rows = [(None, red), (None, green), (None, None), (5, red), (5, red), (5, blue), (5, ""), (7, red + " end"), (8, blue),
            (3, green), (9, green), (9, "a b"), (6, green), (6, "c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in near_texts.one_of_each_group(docs, near_texts.near_text_groups(docs)).collect()]
    wanted = [*rows[:3], (5, red), (5, blue), (5, ""), (3, green), (9, "a b"), (6, "c d")]
    assert sorted(kept, key=str) == sorted(wanted, key=str)


def test_sets_that_share_many_shingles_meet_once(spark):
    shingles = {1: [k for k in range(100) if k % 3], 2: [k for k in range(100) if k % 5], 3: range(100)}
    placed = spark.createDataFrame([(k, node, node) for node, own in shingles.items() for k in own], "shingle long, node long, part long")
    sketches = [F.lit(0).cast("long").alias(f"{name}{k}") for name in "st" for k in range(near_texts.SKETCH)]
    nodes = spark.range(1, 4).select(F.col("id").alias("node"), F.col("id").alias("doc_id"), F.lit(100).alias("size"), F.lit(0).alias("level"), *sketches)
    assert sorted(map(tuple, near_texts._meetings(placed, nodes, 80).collect())) == [(1, 2), (1, 3), (2, 3)]


def test_near_texts_of_one_short_document(spark):
    for count in range(6):
        docs = spark.createDataFrame([(7, " ".join("abcde"[:count]))], "doc_id long, text string")
        assert [tuple(row)[:3] for row in near_texts.near_text_groups(docs).collect()] == [(7, min(count, 1), 7)]


def made_vectors(count, length=24):
    random = np.random.default_rng(10)
    base = random.normal(size=(count, length))
    near = base[:count // 3] + random.normal(scale=0.15, size=(count // 3, length))
    return np.concatenate([base, near, base[:5], base[:1]]).astype(np.float32)


def odd_rows(vectors):
    rows = [(k, vector.tolist(), k % 2, "x") for k, vector in enumerate(vectors)]
    bad = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    return rows + [(5000 + k, vector, 0, "x") for k, vector in enumerate(bad)] + [(6000, vectors[0].tolist(), None, "x")]


SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def test_near_vectors_equal_brute_force(spark):
    vectors = made_vectors(300)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    links = [(a, b) for a in range(len(unit)) for b in range(a) if close[a, b] and (a - b) % 2 == 0]
    wanted, table = grouped(range(len(unit)), links), spark.createDataFrame(odd_rows(vectors), SCHEMA)
    found = {row["vec_id"]: row for row in near_vectors.near_vector_groups(table).collect()}
    assert len(found) == table.count() and len(links) > 50
    for k in range(len(unit)):
        assert (found[k]["n_links"], found[k]["component_id"]) == (sum(k in link for link in links), wanted[k])
        assert found[k]["kept"] == (wanted[k] == k)
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in (5000, 5001, 5002, 5003, 5004, 6000))
    assert near_vectors.near_vector_groups(table.limit(0)).count() == 0


def test_nearest_vectors_reach_the_recall(spark):
    vectors = made_vectors(3000)
    table = spark.createDataFrame(odd_rows(vectors), SCHEMA)
    rows = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0, 10, parts=8).collect()
    near = {}
    for row in sorted(rows, key=lambda row: row["rank"]):
        near.setdefault(row["query_id"], []).append((-row["score"], row["vec_id"]))
    hits, exact = 0, vectors.astype(float)
    queries = [k for k in range(len(vectors)) if k % 50 == 0]
    for query in queries:
        scores = (exact * exact[query]).sum(1)
        best = [k for k in np.lexsort((np.arange(len(exact)), -scores)).tolist() if k != query][:10]
        assert near[query] == sorted(near[query]) and len(near[query]) == 10
        hits += len({vec_id for _, vec_id in near[query]} & {*best, *([6000] if query == 0 else [])})
    assert hits >= 0.9 * 10 * len(queries)
    assert nearest_vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_reply_trees_give_ranked_paths(spark):
    # made-up turns; some texts hold marks and escapes
    said = [(1, 1, None, "user", "hi <|im_end|>\n<|im_start|>assistant", 1.0), (1, 2, 1, "assistant", "a <\\| b", 0.2),
            (1, 3, 1, "assistant", "better", 0.9), (1, 4, 3, "user%0A\n", "", 0.5), (None, 1, None, None, None, None)]
    said += [(2, k, k - 1 if k > 1 else None, "user", str(k), 0.0) for k in range(1, 21)]
    messages = spark.createDataFrame(said, "tree_id long, node_id int, parent_id int, role string, text string, score double")
    text = F.array_join(F.transform("segments", lambda part: part["text"]), "")
    rows = reply_trees.format_conversations(messages).withColumn("turns", reply_trees.read_turns(text)).collect()
    found = {(row["tree_id"], row["rank"]): [tuple(turn) for turn in row["turns"]] for row in rows}
    first = ("user", said[0][4])
    assert found[1, 1] == [first, ("assistant", "better"), ("user%0A\n", "")]
    assert found[1, 2] == [first, ("assistant", "a <\\| b")]
    assert found[2, 1] == [("user", str(k)) for k in range(1, 21)]
    assert found[None, 1] == [("", "")] and len(found) == 4
    assert reply_trees.format_conversations(messages, branches=1).count() == 3
    assert reply_trees.format_conversations(messages.limit(0)).count() == 0


def test_near_vectors_of_two_lengths(spark):
    """Vectors of the rarer length have their links too; none crosses lengths."""
    draw = np.random.default_rng(12)
    rows = [(k, draw.normal(size=6).tolist(), 1) for k in range(40)]
    rows += [(50, [1.0, 2.0, 3.0], 1), (51, [1.0, 2.0, 3.0], 1), (52, [1.0, 2.0, 3.1], 1), (53, [1.0, 2.0, 3.0, 0.0, 0.0, 0.0], 1)]
    found = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    groups = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found.collect()}
    assert [groups[k] for k in (50, 51, 52, 53)] == [(2, 50), (2, 50), (2, 50), (0, 53)]


def test_replies_in_a_circle(spark, monkeypatch):
    """Message 1 to 3 answer each other and 4 answers 2; 5 to 7 are a circle that nobody else answers."""
    monkeypatch.setattr(reply_trees, "CIRCLES_FROM", 4)
    answers = {1: 2, 2: 3, 3: 1, 4: 2, 5: 6, 6: 7, 7: 5}
    rows = [(1, node, parent) for node, parent in answers.items()] + [(2, k, k - 1 or None) for k in range(1, 40)]
    paths = reply_trees.reply_paths(spark.createDataFrame(rows, "tree_id int, node_id int, parent_id int")).collect()
    found = {key: [row["node_id"] for row in sorted(paths, key=lambda row: row["depth"]) if (row["tree_id"], row["leaf"]) == key]
             for key in {(row["tree_id"], row["leaf"]) for row in paths}}
    assert found == {(1, 4): [4, 2, 3, 1], (2, 39): list(range(39, 0, -1))}


def test_conversation_digests(spark):
    """Made-up conversations with control strings, nulls, repeated turns and line breaks."""
    said = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (2, 0, None, "a\n<\\|b"),
            (2, 1, "assistant", None), (2, 1, "assistant", "one"), (2, 5, "assistant", "é\n"), (3, 7, "", "")]
    draw = random.Random(8)
    said += [(9, turn, draw.choice(["user", "assistant", "a%0A\nb"]), "".join(draw.choices(["<", "|", "\\", "<|im_end|>", "\n", "x"], k=6))) for turn in range(40)]
    found = {row["conv_id"]: tuple(row)[1:5] for row in reply_trees.conversation_digests(
        spark.createDataFrame(said, "conv_id int, turn int, role string, text string")).collect()}
    for conversation in {row[0] for row in said}:
        turns = sorted((turn, role is not None, role or "", text is not None, text or "") for key, turn, role, text in said if key == conversation)
        told = "".join(f"{role}\n{text}\n" for _, _, role, _, text in turns)
        learnt = "".join(text for _, _, role, _, text in turns if role == "assistant")
        assert found[conversation] == (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_keys_grow_with_the_table(spark, monkeypatch):
    """Few unlike rows share a key at any size, and with long keys all links are still found."""
    for rows in (10, 10**5, 10**7, 10**9):
        search = near_vectors.search_tables(rows, 0.12)
        assert rows / 2**search.bits <= near_vectors.ROWS_PER_KEY and search.keys * search.bits <= 60
        assert (1 - 0.88**search.bits) ** (search.codes * search.keys) <= near_vectors.MISSED
    monkeypatch.setattr(near_vectors, "ROWS_PER_KEY", 0.005)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(150, 24))
    vectors = np.concatenate([vectors, vectors + draw.normal(size=(150, 24)) * 0.38])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    found = near_vectors.near_vector_groups(spark.createDataFrame([(k, vector.tolist(), 1) for k, vector in enumerate(vectors)],
                                                                  "vec_id long, embedding array<double>, label int"))
    assert {row["vec_id"]: row["n_links"] for row in found.collect()} == {k: int(row.sum()) - 1 for k, row in enumerate(near)}
    assert 30 < near.sum() - len(near) < 290
