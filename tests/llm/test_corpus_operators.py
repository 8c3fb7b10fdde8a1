"""Operators over the whole corpus: near duplicates, language model, totals, mixing, shards, neighbours, pipeline."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cobbler.llm import mixing, near_duplicates, nearest_vectors, sharding, token_counts
from cobbler.workspace import new_work_dir


def shingle_set(text):
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_match_brute_force(make_docs, no_docs, odd_rows):
    dice, rows = random.Random(3), list(odd_rows)
    base = [f"w{i}" for i in range(150)]
    for i in range(60):       # copies with one to five changed words: some linked only through others
        words = list(base)
        for at in dice.sample(range(150), dice.randint(1, 5)):
            words[at] = f"v{dice.randint(0, 9999)}"
        rows.append((1000 + i, " ".join(words), "en", "s"))
    ids = [r for r in rows if r[0] is not None]
    sets, root = {r[0]: shingle_set(r[1]) for r in ids}, {r[0]: r[0] for r in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    got = near_duplicates.near_duplicates(make_docs(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), top(i)) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_copies_are_dropped_row_by_row(make_docs):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (5, three), (7, three), (7, four), (None, three), (8, None), (8, None)]
    kept = near_duplicates.drop_near_duplicates(make_docs([(i, text, "en", "s") for i, text in rows])).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == {(1, one): 1, (None, two): 1, (5, three): 1, (7, four): 1, (8, None): 2}


def test_sketches_merge_and_estimate_similarity():
    dice = np.random.default_rng(1)
    both = np.unique(dice.integers(0, 2 ** 63, 3000).astype(np.uint64))
    a, b = both[:2000], both[1000:]
    merged = np.maximum(near_duplicates.registers(a), near_duplicates.registers(b))
    assert (merged == near_duplicates.registers(both)).all()
    estimate = near_duplicates.similarity(near_duplicates.registers(a), len(a), near_duplicates.registers(b)[None], np.array([len(b)]))
    assert abs(estimate[0] - 1000 / len(both)) < 0.1


def test_totals_follow_signed_changes_once(spark, odd_docs, make_docs, no_docs):
    totals = token_counts.TokenTotals(spark, new_work_dir(spark, "test"))
    assert totals.read().count() == 0
    counted = token_counts.count_tokens(odd_docs).cache()
    assert totals.commit("a", token_counts.inserts(counted)) and not totals.commit("a", token_counts.inserts(counted))
    revised = token_counts.count_tokens(make_docs([(0, "new text", "en", "s0")]))
    totals.commit("b", token_counts.revisions(counted.filter("doc_id = 0"), revised))
    totals.commit("c", token_counts.deletes(counted.filter("source = 's2'")))
    totals.commit("d", token_counts.inserts(token_counts.count_tokens(no_docs)))
    expected = defaultdict(lambda: [0, 0])
    for r in counted.filter("(doc_id != 0 OR doc_id IS NULL) AND (source != 's2' OR source IS NULL)").union(revised).collect():
        expected[r.source, r.lang][0] += 1
        expected[r.source, r.lang][1] += r.tokens
    assert {(r.source, r.lang): [r.documents, r.tokens] for r in totals.read().collect()} == expected


def test_totals_cover_all_documents_after_changes(spark, make_docs, odd_rows, monkeypatch):
    folder, commit, done = new_work_dir(spark, "test"), token_counts.TokenTotals.commit, []
    docs = make_docs(odd_rows)
    docs.write.parquet(f"{folder}/documents.parquet")

    def watched(self, batch, changes):
        done.append((commit(self, batch, changes), changes.filter("sign < 0").count() > 0))
        return done[-1][0]
    monkeypatch.setattr(token_counts.TokenTotals, "commit", watched)
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.token_counts_job(spark, folder).collect()}
    plain = token_counts.count_tokens(docs).groupBy("source", "lang").agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
    assert got == {(r.source, r.lang): (r.documents, r.tokens) for r in plain.collect()}
    assert [new for new, _ in done].count(False) == 1 and sum(removes for _, removes in done) == 2


def test_mixing_meets_target_weights(spark, make_docs, no_docs, odd_docs):
    docs = make_docs([(i, "x" * 100, "en", "big" if i % 10 else "small") for i in range(4000)])
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mixing.mix(docs, mixing.repetition_rates(docs, weights))
    copies = Counter(r.source for r in mixed.collect())
    assert mixed.columns == docs.columns and abs(copies["big"] - 2000) < 250 and abs(copies["small"] - 2000) < 250
    times = Counter(Counter(r.doc_id for r in mixed.filter("source = 'small'").collect()).values())
    assert all(abs(times[k] - 400 * math.exp(-5) * 5 ** k / math.factorial(k)) < 40 for k in range(1, 9))
    assert mixing.mix(docs.repartition(7), mixing.repetition_rates(docs, weights)).groupBy("doc_id").count().exceptAll(mixed.groupBy("doc_id").count()).count() == 0
    assert mixing.mix(no_docs, mixing.repetition_rates(no_docs)).count() == 0
    assert mixing.mix(odd_docs, mixing.repetition_rates(odd_docs, epochs=3.0)).count() > 0


def test_shards_are_even_and_keep_equal_texts_together(odd_docs, no_docs, make_docs):
    docs = make_docs([(i, f"text {i // 3} " + "y" * (i % 50 // 3 * 3 and i // 3 % 40), "en", "s") for i in range(3000)])
    rows = sharding.assign(docs, shards=8).join(docs.select("doc_id", "text"), "doc_id").collect()
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        places[r.text].add(r.shard)
    assert len(rows) == 3000 and len(sizes) == 8 and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(p) == 1 for p in places.values())
    odd = sharding.assign(odd_docs, capacity=50_000).collect()
    assert len(odd) == odd_docs.count() and {r.text_crc32 for r in odd if r.doc_id in (200, 201)} == {0}
    assert sharding.assign(no_docs, shards=8).count() == 0


def test_every_row_is_written_to_its_shard(spark, odd_docs, odd_rows):
    folder, placed = new_work_dir(spark, "test"), sharding.assign(odd_docs, shards=3)
    sharding.write_shards(odd_docs, placed, folder)
    written = spark.read.parquet(folder).collect()
    count = lambda rows: Counter((r[0], r[1]) for r in rows)
    assert count((r.doc_id, r.text) for r in written) == count(odd_rows)
    assert Counter((r.doc_id, r.shard, r.slot) for r in written) == Counter((r.doc_id, r.shard, r.slot) for r in placed.collect())


def test_best_fit_takes_the_tightest_room():
    dice = random.Random(4)
    sizes = [dice.randint(1, 400) for _ in range(2000)]
    rooms, plain = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, shard) for shard, room in enumerate(rooms) if room >= sizes[i]]
        plain[i] = min(fits)[1] if fits else len(rooms)
        rooms[plain[i]:plain[i] + 1] = [(rooms[plain[i]] if fits else 1000) - sizes[i]]
    assert sharding.best_fit_decreasing(sizes, 1000) == plain


def test_neighbours_match_brute_force(spark):
    dice = np.random.default_rng(6)
    data = dice.normal(size=(1500, 12)) * dice.uniform(0.5, 2, (1500, 1))
    data[100:400] = data[100]                 # one vector that 300 rows share
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None] * 12), (2080, [1.0]), (None, [1.0] * 12)]
    vectors = spark.createDataFrame(rows + [(*r, "x") for r in odd] + [rows[3]], "vec_id long, embedding array<double>, score string")
    usable = nearest_vectors.usable(vectors)
    found = defaultdict(list)
    for r in nearest_vectors.search_index(nearest_vectors.build_index(usable, 20), usable.filter("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        scores = (data * data[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20].tolist()) & set(found[q]))
    assert len(found) == 75 and hits >= 0.9 * 20 * 75
    none = usable.limit(0)
    assert nearest_vectors.search_index(nearest_vectors.build_index(none, 20), none, 20).count() == 0


def test_as_many_neighbours_as_asked_for(spark):
    points = np.random.default_rng(6).normal(size=(400, 8))
    vectors = nearest_vectors.usable(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>"))
    found = nearest_vectors.search_index(nearest_vectors.build_index(vectors, 200), vectors.filter("id < 5"), 200)
    assert Counter(r.query_id for r in found.collect()) == {i: 200 for i in range(5)}


def test_pipeline_stages_take_effect(spark, make_docs, odd_rows, no_docs):
    import corpus_pipeline
    folder = new_work_dir(spark, "test")
    make_docs(odd_rows).write.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in encoded.collect()}
    assert encoded.columns == ["doc_id", "ids"] and ids and not ids & {*range(100, 112), *range(200, 206)}
    no_docs.write.parquet(f"{folder}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0


def test_pipeline_drops_copies_from_a_similarity_of_080(spark, make_docs):
    import corpus_pipeline
    words = [f"w{i}" for i in range(150)]
    changed = lambda *places: " ".join("new" if i in places else w for i, w in enumerate(words))
    texts = [changed(), changed(30, 70, 110), changed(20, 50, 80, 110, 140)]       # similarities to the first: 0.81 and 0.71
    docs = make_docs([(i, text, "en", "s") for i, text in enumerate(texts)])
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()} == {0, 2}
