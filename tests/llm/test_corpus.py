"""The corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from shelfcast.llm import chat, decontamination, language, licenses, line_dedup, neighbours, ngram_join, packing, quality, sentence_dedup
from shelfcast.llm.components import connected_components

DOCS = "doc_id long, text string, n_removed string, n_hit int"


def documents(spark, texts):
    """A table with two extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], DOCS)


def test_passages_match_a_plain_search(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("a b c É 12".split(), k=rng.randint(0, 40))) for _ in range(120)] + [None, "", "A b, c-É\n12 a"]
    items = [(i, " ".join(rng.choices("a b c É 12".split(), k=k))) for i, k in enumerate([3, 4, 5, 6, 12, 0])] + [(None, "a b"), (9, None)]
    phrases = {}
    for item, text in items[:6]:
        w = text.replace("É", "é").lower().replace("é", "É").split()
        for i in range(max(1, len(w) - 4) if w else 0):
            phrases.setdefault(tuple(w[i : i + 5]), set()).add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 30):
        found = decontamination.find_passages(documents(spark, texts), benchmark, window=5, block_bytes=block_bytes)
        for row in found.collect():
            w = [x.decode() for x in decontamination.words(texts[row.doc_id])]
            hit, names = set(), set()
            for phrase, ids in phrases.items():
                for i in range(len(w) - len(phrase) + 1):
                    if tuple(w[i : i + len(phrase)]) == phrase:
                        hit |= set(range(i, i + len(phrase)))
                        names |= ids
            assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(names))
            assert bool(row.removal_spans) == bool(hit)


def test_cut_passages_keeps_the_rest(spark):
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = documents(spark, ["Start: One, two three FOUR! End.", "nothing here", None])
    left = decontamination.cut_passages(decontamination.find_passages(docs, benchmark)).orderBy("doc_id").collect()
    assert [r.text for r in left] == ["Start: ! End.", "nothing here", None]


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", "one", "one", "One two"]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 40, 150]))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    for block_bytes in (1 << 20, 2000):
        got = ngram_join.similar_documents(documents(spark, texts), n=3, percent=80, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_common_shingles_are_counted_over_all_documents(spark):
    """Made-up texts: notice i stands in i * 5 of 6,000 documents, everything else in one."""
    texts = [f"w{i} x{i} " + " ".join(f"notice{k} says so" for k in range(1, 7) if i % 1200 < k) for i in range(6000)]
    sets = [ngram_join.shingles(t, 3) for t in texts]
    shards = [ngram_join.often_held(sets[i : i + 3000], ngram_join.COMMON_SHARE / 2 * 3000) for i in (0, 3000)]
    rows = [([int(x) for x in g.view(np.int64)], [int(n) for n in c]) for g, c in shards]
    counted = spark.createDataFrame(rows + [(None, None)] * 5998, "_often array<long>, _holders array<long>")
    found = set(ngram_join.common_shingles(counted).tolist())
    grams, holders = np.unique(np.concatenate(sets), return_counts=True)
    share = ngram_join.COMMON_SHARE * len(texts)
    assert {*grams[holders >= share].tolist()} <= found <= {*grams[holders >= share / 2].tolist()}
    assert found


def test_near_copies_are_compared_about_once_each(monkeypatch):
    rng, compared, plain = np.random.default_rng(7), [], ngram_join.can_link
    bases = [rng.integers(0, 1 << 63, 100).astype(np.uint64) for _ in range(3)]
    marks = np.array([ngram_join.sketch(np.append(bases[i % 3][1:], np.uint64(i))) for i in range(1500)])
    monkeypatch.setattr(ngram_join, "can_link", lambda a, b, percent: compared.append(len(b)) or plain(a, b, percent))
    forest = ngram_join.Forest()
    ngram_join.link_nodes(np.arange(1500), marks, 80, forest)
    want = ngram_join.Forest()
    for i in range(1500):
        for j in np.flatnonzero(plain(marks[i : i + 1], marks[:i], 80)).tolist():
            want.join(i, j)
    assert [forest.root(i) for i in range(1500)] == [want.root(i) for i in range(1500)]

    compared.clear()
    ngram_join.link_nodes(np.arange(500), marks[::3], 80, ngram_join.Forest())
    assert sum(compared) < 5 * 500


def test_components_of_a_chain_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({got[i] for i in range(41)}) == 1 and len({got[i] for i in range(100, 120)}) == 1 and got[0] != got[100]


@pytest.mark.parametrize("dedup, joiner", [(line_dedup.dedup_lines, "\n"), (sentence_dedup.dedup_sentences, " ")])
def test_later_runs_go_and_first_ones_stay(spark, dedup, joiner):
    shared = ["This is the first shared part.", "Here is the second one.", "The third ends it all."]
    texts = [joiner.join(["Own start here."] + shared), joiner.join(shared + ["Own end here."]), joiner.join(shared[:2]), None, ""]
    got = dedup(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "Own end here.", texts[2], None, ""]
    assert [r.n_removed for r in got] == [0, 3, 0, 0, 0]
    assert dedup(documents(spark, texts).limit(0)).count() == 0


def test_no_long_passage_repeats(spark):
    rng = random.Random(8)
    new = lambda k: [f"{rng.choice('abc')}{rng.randrange(10**6)}{rng.choice(['', '', '', '', '.'])}" for _ in range(k)]
    shared, one = new(140), new(60)
    texts = [new(30) + shared + new(30), new(9) + shared[20:90] + new(9), shared[89:], new(70), new(5) + one + new(5) + one, shared[:50] + new(1)]
    left = [r.text.split() for r in sentence_dedup.dedup_sentences(documents(spark, map(" ".join, texts)), run_length=99).orderBy("doc_id").collect()]
    assert left == [texts[0], texts[1][:9] + texts[1][79:], [], texts[3], texts[4][:70], texts[5]]


def test_repeated_stretches_match_a_plain_search(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choices(["a", "bb", "c.", "dd", "e", "f."], k=rng.randint(0, 25))) for _ in range(40)]
    texts += rng.choices(texts, k=20) + [" ".join(f"w{i}" for i in range(30)), "one. two.", "one. two.", None, None, ""]
    rows = [(None if i == 50 else i, text) for i, text in enumerate(texts)]
    seen, want = {}, {}
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        words, bounds = sentence_dedup.words_and_sentences(text)
        runs = [(a, b) for a, b in zip(bounds, bounds[2:], strict=False) if len(" ".join(words[a:b])) - 1 >= 8]  # without the space between both sentences
        gone = set()
        for a, b in sorted(runs + [(i, i + 9) for i in range(len(words) - 8)]):
            if seen.setdefault(tuple(words[a:b]), (doc, a)) != (doc, a):
                gone |= set(range(a, b))
        want[doc] = [w for i, w in enumerate(words) if i not in gone]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sentence_dedup.dedup_sentences(table, run_length=2, min_chars=8, passage_words=9).collect()
    assert {r.doc_id: (r.text or "").split() for r in got} == want and len(got) == len(rows)


def test_white_space_does_not_tell_sentences_apart(spark):
    texts = ["Some first sentence here. And one more of them.\nThe last one is here.\nMore.", "Some first  sentence here.\nAnd one more of them. The last one is here."]
    assert [r.n_removed for r in sentence_dedup.dedup_sentences(documents(spark, texts)).orderBy("doc_id").collect()] == [0, 3]


def test_packing_is_gapless_and_near_the_bound(spark):
    rng = random.Random(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, [" ".join(rng.choices(["alpha", "beta", "Ünï", "42", "\n"], k=rng.randint(0, 90))) for _ in range(150)] + [None, ""])
    packed = packing.pack_documents(docs, path, capacity=64)
    encoder, places, total = packing.load_encoder(path), {}, 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in packed.collect():
        ids = packing.token_ids(encoder, texts[row.doc_id], 2)[row.start : row.start + row.length]
        assert len(ids) == row.length and zlib.crc32(ids.tobytes()) == row.ids_crc32
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
        total += row.length
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    lengths = np.array([length for parts in places.values() for _, length in parts])
    assert len(places) <= 1.03 * packing.fewest_sequences(lengths, 64) + 1
    many = packing.pack_pieces(packed, capacity=64, group_size=20).select("sequence_id").distinct().count()
    assert many <= len(places) + 3
    assert packing.packed_sequences(docs, packed, path).agg(F.sum(F.size("ids"))).first()[0] == total


def test_encoder_equals_the_published_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    theirs = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ours = packing.load_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ["", " ", "a  b\n\n c\t", "I'll don't É ß 漢字 🙂‍ x²½", "x" * 3000, " 　 end  ", "one<|endoftext|> two <|endoftext|>"]:
        assert theirs.encode(text, add_special_tokens=False).ids == packing.token_ids(ours, text, 2)[:-1].tolist()


def test_lower_bound_never_exceeds_the_packing():
    rng = np.random.default_rng(0)
    for _ in range(30):
        lengths = rng.integers(1, 101, 60)
        assert packing.fewest_sequences(lengths, 100) <= packing.best_fit_decreasing(lengths, 100)[0].max() + 1
    assert packing.fewest_sequences(np.array([51, 51, 51]), 100) == 3
    assert packing.fewest_sequences(np.full(50_000, 400), 1024) == 25_000


def test_certified_groups_stay_and_gaps_close_by_exchange(spark):
    count = lambda frame: frame["sequence_id"].nunique()

    def packed(lengths, step=0, group=0):
        sizes = np.asarray(lengths["length"] if isinstance(lengths, pd.DataFrame) else lengths)
        shares = packing.least_shares(np.bincount(sizes, minlength=101), 100)
        start = lengths if isinstance(lengths, pd.DataFrame) else pd.DataFrame({"length": lengths, "sequence_id": None, "offset": None})
        return packing._group_packer(step, 100, shares, True)(start.assign(_group=group))

    certified = packed(np.full(41, 40))
    assert count(certified) == packing.fewest_sequences(np.full(41, 40), 100) == 21 and certified["_open"].sum() == 1

    rng = np.random.default_rng(1)
    groups = [packed(rng.integers(10, 60, 200), group=i) for i in range(8)]
    gaps = [g for g in groups if count(g) > packing.fewest_sequences(g["length"].to_numpy(), 100)]
    handed_on = pd.concat([g[g["_open"]] for g in gaps])
    again = packed(handed_on, step=1)
    assert len(gaps) > 1 and count(again) == count(handed_on) - again["_saved"].sum() < count(handed_on)

    lengths = np.random.default_rng(2).integers(10, 60, 3000)
    table = spark.createDataFrame([(None, int(n)) for n in lengths], "page string, length long")
    rows = packing.pack_pieces(table, capacity=100, group_size=150).toPandas()
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert sorted(rows["length"]) == sorted(lengths) and rows.groupby("sequence_id")["length"].sum().max() <= 100
    apart = sum(packing.best_fit_decreasing(part, 100)[0].max() + 1 for part in np.split(lengths, 20))
    assert packing.fewest_sequences(lengths, 100) <= count(rows) < apart
    assert packing.pack_pieces(table.limit(0)).count() == 0


def test_chats_fold_render_and_read_back(spark):
    tricky = r"</s> [INST] <\s> [/INST] \ [\\INST] <"
    log = [(1, 1, "message", "user", tricky), (1, 2, "message", "assistant", "draft"), (1, 3, "regenerate", None, None), (1, 4, "delta", None, "fi"), (1, 5, "delta", None, tricky)]
    log += [(1, 6, "message", "a\nrole", None), (2, 1, "message", "assistant", "old"), (2, 2, "edit", None, "new"), (None, 1, "delta", "user", "lost")]
    messages = chat.fold_events(spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string"))
    chats = chat.render_chats(messages)
    read = chats.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    assert got[1] == ([("user", tricky), ("assistant", "fi" + tricky), ("a\nrole", "")], "fi" + tricky)
    assert got[2] == ([("assistant", "new")], "new")
    assert got[None] == ([("user", "lost")], "")


def test_neighbours_match_brute_force_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:140] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), leaf_rows=40).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    assert sorted(got) == list(range(0, 300, 50))
    for query, found in got.items():
        score = np.round(unit @ unit[query], 12)
        score[query] = -9
        assert found == np.lexsort((np.arange(300), -score))[:5].tolist()


def test_language_model_knows_held_out_texts():
    rng = random.Random(4)
    words = {"aa": "the and with from this that".split(), "bb": "der und mit von diese nicht".split()}
    texts = [(lang, " ".join(rng.choices(w, k=rng.randint(2, 20)))) for lang, w in words.items() for _ in range(80)]
    model = language.fit_language_model([t for _, t in texts[::2]], [lang for lang, _ in texts[::2]])
    assert np.mean([model.predict(t)[0] == lang for lang, t in texts[1::2]]) > 0.95
    assert model.predict(None) == model.predict("12 !?") == model.predict("½ ② _") == ("und", 0.0)


def test_languages_without_a_labelled_document(spark):
    docs = documents(spark, ["some words", None]).withColumn("lang", F.lit(None).cast("string"))
    found = language.identify_languages(docs, language.train_language_model(docs)).collect()
    assert [(r.lang_pred, r.score, r.confident) for r in found] == [("und", 0.0, False)] * 2
    assert language.identify_languages(docs.limit(0), language.train_language_model(docs.limit(0))).count() == 0


def test_two_views_tell_junk_from_prose(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choices("a page of plain words about many things".split(), k=40)) for _ in range(60)]
    bad = [" ".join(rng.choices(["BUY!!", "***", "CLICK", "$$$"], k=40)) for _ in range(60)]
    docs = documents(spark, good + bad + [None])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    views = quality.train_quality_model(docs, labels, ["n_hit"])
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs, views, ["n_hit"]).collect()}
    assert all((scores[i] > 0.5) == (i < 60) for i in range(121))


def test_quality_model_is_fitted_outside_the_driver(spark, monkeypatch):
    docs = documents(spark, ["a page of plain words", "BUY!! CLICK $$$"] * 30)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    monkeypatch.setattr(type(docs), "toPandas", lambda self: pytest.fail("page features reach the driver"))
    assert [v.weights.any() for v in quality.train_quality_model(docs, labels, [])] == [True, True]
    one_kind = quality.train_quality_model(docs, labels.where("quality = 1"), [])
    assert [(v.weights.any(), v.bias) for v in one_kind] == [(False, 5.0)] * 2


def test_licence_notices_are_found_and_confirmed(spark):
    plain = ["Some words under the old tree.\nMore of them.", "A version without any terms.", None, ""] * 20
    docs = documents(spark, ["Text.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0."] + plain)
    found = licenses.find_licenses(docs, *licenses.train_license_model(docs)).orderBy("doc_id").collect()
    assert [[n.family for n in r.notices] for r in found] == [["MIT"], ["CC-BY-NC-4.0"]] + [[]] * len(plain)


def test_licence_versions_and_other_notices_are_told_apart(spark):
    rng = random.Random(9)
    plain = [" ".join(rng.choices("some words under the old tree and more of them by all rights in this house".split(), k=12)) for _ in range(200)]
    notices = {
        "All rights reserved.": "All-Rights-Reserved",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 1.": "unknown",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "Released under the BSD 3-Clause License.": "BSD-3-Clause",
        "Released under the BSD 2-Clause License.": "BSD-2-Clause",
        "Licensed under CC BY-NC-ND 4.0.": "unknown",
        "Licensed under the terms of the European Union Public Licence.": "unknown",
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.": "GPL-3.0",
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": "LGPL-2.1",
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.": "MPL-2.0",
        "MIT License": "MIT",
        "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL-3.0",
        "SPDX-License-Identifier: EUPL-1.2": "unknown",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:": "BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "ISC",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
    }
    docs = documents(spark, [*notices, *plain])
    found = licenses.find_licenses(docs, *licenses.train_license_model(docs)).orderBy("doc_id").collect()
    assert [[n.family for n in r.notices] for r in found] == [[f] for f in notices.values()] + [[]] * len(plain)


def test_menus_of_short_lines_go_and_brackets_stay(spark):
    texts = ["Home\nNews\nShop\nOne text.\n}\n}\n}", "Home\nNews\nShop\nOther text.\n}\n}\n}"]
    assert [r.text for r in line_dedup.dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [texts[0], texts[1][15:]]
