import collections

from chargebase.llm.mixing import mix_documents, mixed_words, mixture_plan, source_targets


def documents(spark):
    """Made-up documents: a source with a third of the rows, tiny sources, a null one, empty texts."""
    rows = [(i, "big" if i % 3 == 0 else f"s{i % 7}", "word " * (i % 97 * 9), 1) for i in range(900)]
    rows += [(1000, None, "a b c", 1), (1001, "é", "one two", 1), (1002, "", None, 1), (1003, "empty", " \n", 1), (7, "s0", "word " * 63, 1)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, target int")


def plain_targets(size, weights=(3, 1, 2)):
    names = sorted(size, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % 3] for i, n in enumerate(names)}
    target = {n: 1.5 * sum(size.values()) * weight[n] / sum(weight.values()) for n in names}
    while over := [n for n in names if target[n] > 2 * size[n] + 1e-9]:
        excess = sum(target[n] - 2 * size[n] for n in over)
        target |= {n: 2 * size[n] for n in over}
        free = [n for n in names if target[n] < 2 * size[n] - 1e-9]
        target |= {n: target[n] + excess * weight[n] / sum(weight[m] for m in free) for n in free}
    return target


def test_targets_and_taken_words(spark):
    rows = mixed_words(documents(spark)).collect()
    assert len(rows) == 905
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert r["size"] == len((r.doc.text or "").split()) and 0 <= r.taken <= 2 * r["size"]
        size[r.doc.source] += r["size"]
        taken[r.doc.source] += r.taken
        target[r.doc.source] = r.target
    expected = plain_targets(size)
    assert all(abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - expected[s]) <= 1 for s in expected)


def test_every_stretch_of_slots_follows_the_weights(spark):
    sized = spark.createDataFrame([(i, "abc"[i % 3], 500, i * 7919 % 1000) for i in range(600)], "row long, source string, size long, draw long")
    targets = source_targets(sized)
    share = {r.source: r.target for r in targets.collect()}
    plan = mixture_plan(sized, targets).join(sized, "row").select("slot", "source", "length").collect()
    last = max(r.slot for r in plan)
    for low in range(0, last - last // 8, last // 8):
        words = collections.Counter()
        for r in plan:
            words[r.source] += r.length * (low <= r.slot < low + last // 8)
        assert all(abs(words[s] / sum(words.values()) - share[s] / sum(share.values())) < 0.03 for s in share)


def test_whole_documents_are_repeated(spark):
    docs = documents(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    times = collections.Counter(r.doc_id for r in mixed.collect())
    assert {n for i, n in times.items() if i != 7} == {1, 2} and 1002 not in times


def test_empty_table(spark):
    assert mixed_words(documents(spark).limit(0)).count() == 0
