"""The corpus operators against plain versions, on small rows made here. All texts, names and numbers are made up."""

import math
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import corpus_pipeline
from rhythmlake.llm import binary_packing, kneser_ney, language, quality, toxicity
from rhythmlake.llm.decontamination import benchmark_passages
from rhythmlake.llm.fm_index import FMIndex
from rhythmlake.llm.labelled import sample_labelled
from rhythmlake.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from rhythmlake.llm.personal_data import find_spans
from rhythmlake.llm.phrase_fingerprint import fingerprints, likeness, phrase_ends
from rhythmlake.llm.repeated_lines import remove_repeats, without_repeats
from rhythmlake.llm.spans import WHITE, annotate, find_words, hash_spans, text_bytes

WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "en", 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long, row string")


def test_words_and_hashes():
    texts = ["", None, " a  b\n", "é x", "ab" * 5000, "a b"]
    data = text_bytes(pa.array(texts, pa.string()))
    found = find_words(data, WHITE)
    got = [data.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)]
    want = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert got == [w for each in want for w in each]
    assert np.diff(found.bounds).tolist() == [len(w) for w in want]
    hashes = hash_spans(data.data, found.starts, found.ends)
    assert len({*zip(got, hashes.tolist())}) == len(set(got)) == len(set(hashes.tolist()))


def test_index_finds_every_occurrence():
    chosen = random.Random(1)
    sequence = np.array([0, *[chosen.choice([0, 1, 1, 2, 3]) for _ in range(500)], 0])
    phrases = np.array([[1, 1, 2], [3, 0, 0], [2, 1, 0], [3, 3, 3]])
    lengths = np.array([3, 1, 2, 3])
    index = FMIndex(sequence, 3)
    low, high = index.search(phrases, lengths)
    for phrase, n, a, b in zip(phrases, lengths, low, high):
        want = [i for i in range(len(sequence) - n) if (sequence[i : i + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(a, b))) == want


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages(spark, block_bytes):
    item = prose(1, 20)
    docs = documents(spark, [prose(2, 30) + " " + item + " " + prose(3, 30), prose(4, 50), "Short one!", None, "", item.upper()])
    items = spark.createDataFrame([(5, item), (6, "short ONE"), (7, None), (8, ""), (5, item)], "item_id long, text string")
    found = {r.row.doc_id: r for r in benchmark_passages(docs, items, block_bytes=block_bytes).collect()}
    assert [(found[i].n_words, found[i].n_hit, sorted(found[i]["items"]), found[i].contaminated) for i in range(6)] == [
        (80, 20, [5], True), (50, 0, [], False), (2, 2, [6], True), (0, 0, [], False), (0, 0, [], False), (20, 20, [5], True),
    ]
    assert found[0].spans[0].asDict() == {"begin": 30, "end": 50}


def test_repeated_passages_stay_where_they_came_first(spark):
    passage = ".\n".join(prose(i, 12) for i in range(5)) + "."
    docs = documents(spark, [f"One alone.\n{passage}\nThe end.", f"Another.\n{passage}\nBye now.", None, "", prose(9, 60), passage])
    found = {r.row.doc_id: r for r in remove_repeats(docs).collect()}
    assert found[0].cleaned == f"One alone.\n{passage}\nThe end."
    assert found[1].cleaned == "Another.\nBye now."
    assert [found[i].cleaned for i in (2, 3, 4, 5)] == [None, "", prose(9, 60), ""]
    assert without_repeats(docs).columns == docs.columns


def test_repeated_passages_are_found_wherever_they_begin(spark):
    passage = prose(1, 80)
    edited = passage.split()
    edited.insert(40, "inserted")
    docs = documents(spark, [f"{prose(2, 37)} {passage} {prose(3, 20)}", f"{prose(4, 50)} {passage} {prose(5, 9)}", f"{prose(6, 5)} {' '.join(edited)}"])
    found = {r.row.doc_id: r.cleaned.split() for r in remove_repeats(docs).collect()}
    assert len(found[0]) == 137
    assert 59 <= len(found[1]) < 59 + 20
    assert 6 <= len(found[2]) < 6 + 40


def test_repeated_passages_of_short_lines(spark):
    menu = "\n".join(prose(1, 60).split())
    shouted = prose(2, 60).replace(" ", "! ")
    # Random characters, not a real text.
    unspaced = "".join(chr(0x4E00 + random.Random(i).randrange(3000)) for i in range(90))
    short = "One\nTwo\nThree"
    docs = documents(spark, [f"{menu}\n{shouted}\n{unspaced}\n{short}", f"Menu\n{menu}", f"Loud\n{shouted}", f"Plain\n{unspaced}", f"{short}\nFour"])
    found = {r.row.doc_id: r.cleaned for r in remove_repeats(docs).collect()}
    assert [found[i] for i in range(1, 5)] == ["Menu\n", "Loud\n", "Plain\n", f"{short}\nFour"]


def test_near_duplicate_groups(spark):
    base = prose(1, 200).split()
    texts = [None, "", "one two", "ONE  two", prose(2, 80)]
    for i in range(40):
        copy = list(base)
        for _ in range(i // 4):
            copy[random.Random(i).randrange(200) + 0] = f"edit{i}"
            copy[(i * 37 + 11 * _) % 200] = f"more{i}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = without_near_duplicates(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_texts_are_sent_to_python_once(spark):
    docs = documents(spark, [prose(1, 40), None, ""])
    fields = T.StructType([T.StructField("n_bytes", T.LongType())])
    seen = annotate(docs, lambda texts: {"n_bytes": np.diff(texts.offsets)}, fields, keep=docs.columns)
    assert sorted((r.row.text or "", r.n_bytes) for r in seen.collect()) == [("", 0), ("", 0), (prose(1, 40), len(prose(1, 40)))]
    for found in (seen, remove_repeats(docs)):
        sent = found._jdf.queryExecution().optimizedPlan().children().apply(0).schema().simpleString()
        assert sent.count("text:string") == 1


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = binary_packing._tokenizer(path)
    texts = ["", None, "Hello, it's ÉTÉ 2024 x", "a <|endoftext|> b<|startoftext|>c", prose(1, 3000)]
    pieces = binary_packing.pack(documents(spark, texts), path).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == i]
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 and p.offset == 0 for p in own)
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_units_are_encoded_once_and_as_in_their_words():
    path = binary_packing.default_tokenizer()
    tokenizer = binary_packing._tokenizer(path)
    # Made-up mixtures of what may join its neighbours: apostrophes, accents, letters that change their length, special tokens.
    parts = [*"aSt1,.'<|>- \n\x00\x1c\xa0", *"\u00c9\u00df\u00d7\u0130\u212a\u03a3\u0301\u0338\u4e2d", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(parts, draw.integers(0, 20))) for _ in range(3000)]
    ids, bounds = binary_packing.encode(path, text_bytes(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]

    binary_packing.encode(path, text_bytes(pa.array(["some plain words 12 , . ! ;"])))
    known = len(binary_packing._KNOWN[path].hashes)
    binary_packing.encode(path, text_bytes(pa.array(["Some, plain. WORDS! 21;"])))
    assert len(binary_packing._KNOWN[path].hashes) == known


def test_prepared_corpus_holds_its_token_ids(spark):
    tokenizer = binary_packing._tokenizer(binary_packing.default_tokenizer())
    text = prose(4, 50)
    rows = corpus_pipeline.pack_sequences(spark, documents(spark, [text]), "").orderBy("start").collect()
    assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_phrases_are_the_shortest_new_ones():
    data = b"abababcabcabcabcaaaaaaaaaaaa" * 20
    seen, start = set(), 0
    for end in phrase_ends(data):
        phrase = data[start:end]
        assert end == len(data) or phrase not in seen
        assert len(phrase) == 1 or phrase[:-1] in seen
        seen.add(phrase)
        start = end
    assert start == len(data)
    made = fingerprints([data, data, b"", b"", prose(1, 500).encode()])
    assert likeness(made[[0, 0, 2]], made[[1, 2, 3]]).tolist() == [1.0, 0.0, 1.0]


def test_personal_data():
    # Invented addresses and numbers; the card number is a published test number.
    text = "to ann.b@mail.example.org, 10.0.0.300 or 10.0.0.30; 4111 1111 1111 1111, +1 (555) 010-9999, token = 'abcdef123456'"
    kinds = [(k, text[a:b]) for k, a, b in find_spans(text)]
    assert kinds == [
        (0, "ann.b@mail.example.org"), (1, "10.0.0.30"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-9999"), (6, "abcdef123456"),
    ]


def labelled(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ["number", "text", "label"])


def test_models_on_held_out_texts(spark):
    # Made-up insults mark the toxic texts.
    sample = labelled(spark, [(prose(i, 60) + (" grumblehead " + prose(i + 1, 5)) * (i % 2), i % 2) for i in range(400)])
    test = text_bytes(pa.array([prose(1000, 50), prose(1001, 50) + " Grumblehead!", ""]))
    scores = toxicity.score_texts(test, toxicity.fit(sample))
    assert scores[1] > 0.5 > max(scores[0], scores[2])
    junk = labelled(spark, [(prose(i, 60).replace(" ", "### " if i % 2 else " "), 1 - i % 2) for i in range(300)])
    scores = quality.score_texts(text_bytes(pa.array([prose(1, 40), prose(2, 40).replace(" ", "### "), ""])), quality.fit(junk))
    assert scores[0] > 0.7 > scores[1]
    spoken = labelled(spark, [(prose(i, 40) if i % 2 else prose(i, 40).replace("w", "ü"), "ab"[i % 2]) for i in range(200)])
    model = language.fit(spoken)
    assert language.predict_texts(text_bytes(pa.array([prose(1, 300), prose(2, 9).replace("w", "ü")])), model)["lang"].tolist() == ["b", "a"]


def test_toxic_expression_of_ordinary_words(spark):
    """Both words are common in ordinary texts; only side by side are they an insult (a made-up one)."""
    rows = []
    for i in range(400):
        words = prose(i, 80).split()
        words[20], words[60] = "wet", "sock"
        if i % 2:
            words[30:32] = ["wet", "sock"]
        rows.append((" ".join(words), i % 2))
    model = toxicity.fit(labelled(spark, rows))
    apart, together = prose(1000, 50).split(), prose(1001, 50).split()
    apart[10], apart[30] = "sock", "wet"
    together[10:12] = ["wet", "sock"]
    scores = toxicity.score_texts(text_bytes(pa.array([" ".join(apart), " ".join(together)])), model)
    assert scores[1] > 0.5 > scores[0]


def test_inflected_insult(spark):
    """Each toxic text holds another form of one word (a made-up insult), so no form is known beforehand."""
    form = lambda i: "grumbl" + "".join("aeioumnrst"[int(c)] for c in f"{i:04d}")
    model = toxicity.fit(labelled(spark, [(prose(i, 60) + f" {form(i)} " * (i % 2) + prose(i + 1, 5), i % 2) for i in range(400)]))
    scores = toxicity.score_texts(text_bytes(pa.array([prose(1000, 50), prose(1001, 50) + " " + form(7777)])), model)
    assert scores[1] > 0.5 > scores[0]


def test_phrases_that_recur_in_both_classes(spark):
    """By chance more toxic texts than others hold each phrase; an insult (a made-up one) still outweighs them."""
    phrases = [" ".join(f"p{k}x{i}" for i in range(6)) for k in range(15)]
    rows = []
    for i in range(600):
        # Each phrase stands in 20 toxic texts and in 5 others.
        phrase = phrases[i // 2 % 15] if i % 2 or i < 150 else ""
        rows.append((f"{prose(i, 40)} {phrase} {prose(i + 1000, 10)}" + " grumblehead" * (i % 2) + f" {prose(i + 2000, 10)}", i % 2))
    model = toxicity.fit(labelled(spark, rows))
    quoting = [f"{prose(i + 5000, 40)} {phrase} {prose(i + 6000, 20)}" for i, phrase in enumerate(phrases)]
    insulting = [f"{prose(i + 7000, 40)} grumblehead {prose(i + 8000, 20)}" for i in range(20)]
    scores = toxicity.score_texts(text_bytes(pa.array(quoting + insulting)), model)
    assert max(scores[:15]) < 0.5 < min(scores[15:])


def test_only_clear_differences_tell_classes_apart():
    before = np.array([[50.0, 6, 44, 0], [50.0, 14, 6, 30]])
    pairs = np.array([1, 2, 3, 7])
    texts = np.array([[4.0, 0, 50, 46], [11.0, 40, 50, 9]])
    counts = kneser_ney.PairCounts(before, before.sum(0), np.array([[100.0, 0, 0, 0], [100.0, 10, 0, 0]]), pairs, texts)
    got = kneser_ney.without_chance(counts)
    assert got.pairs.tolist() == [2, 7] and got.texts.tolist() == [[0, 46], [40, 9]]
    assert got.before.tolist() == [[50, 10, 44, 0], [50, 10, 6, 30]]


def test_pair_models_follow_the_formula(spark):
    """Counts from tasks and the probabilities made of them, against plain dictionaries."""
    chosen = random.Random(4)
    texts = [(" ".join(chosen.choice("abcdefgh") for _ in range(60)), i % 2) for i in range(40)]
    sample = labelled(spark, texts).withColumn("fold", F.lit(0))
    vocabulary = toxicity._vocabulary(sample)
    counts = toxicity._pair_counts(sample, vocabulary)[toxicity.FOLDS]
    models = kneser_ney.fit(counts)
    held = [{}, {}]
    for text, label in texts:
        words = text.split()
        for pair in set(zip(["<"] + words, words)):
            held[label][pair] = held[label].get(pair, 0) + 1
    words = "abcdefgh"
    number = dict(zip(words, toxicity._numbered(text_bytes(pa.array([" ".join(words)])), vocabulary)[1].tolist())) | {"<": toxicity.BEGINNING}
    n = len(words) + 2
    before = lambda pairs, w: len({v for v, x in pairs if x == w})
    either = {**held[0], **held[1]}
    for label in (0, 1):
        for v in "<" + words:
            for w in words:
                shared = (before(either, w) + 0.5) / (len(either) + 0.5 * n)
                taken = {x: max(before(held[label], x) - kneser_ney.WORD_DISCOUNT, 0) / len(held[label]) for x in words}
                word = taken[w] + (1 - sum(taken.values())) * shared
                after = kneser_ney.PRIOR_TEXTS + sum(c for (first, _), c in held[label].items() if first == v)
                own = {x: max(held[label].get((v, x), 0) - kneser_ney.PAIR_DISCOUNT, 0) / after for x in words}
                got = kneser_ney.probabilities(models, np.array([number[v]]), np.array([number[w]]))[label, 0]
                assert got == pytest.approx(own[w] + (1 - sum(own.values())) * word)
        every = kneser_ney.probabilities(models, np.full(n, number["a"]), np.arange(n))[label]
        assert every.sum() == pytest.approx(1)


def test_quality_sums_all_pairs_of_features():
    generator = np.random.default_rng(1)
    n = quality.BUCKETS + quality.STRUCTURE
    model = quality.QualityModel(0.3, generator.normal(size=n), generator.normal(size=(n, quality.FACTORS)))
    features = quality.features_of(text_bytes(pa.array([prose(1, 9) + "!", "", "One\nTwo one"])))
    got, _ = quality._outputs(model, features)
    for i, (a, b) in enumerate(zip(features.bounds, features.bounds[1:])):
        active = list(zip(features.index[a:b], features.value[a:b]))
        want = model.bias + sum(model.weights[f] * x for f, x in active)
        want += sum(model.factors[f] @ model.factors[g] * x * y for (f, x), (g, y) in combinations(active, 2))
        assert got[i] == pytest.approx(want, rel=1e-4)


def test_language_filters_slide_over_the_whole_text():
    generator = np.random.default_rng(2)
    filters = [generator.normal(size=(width, 256, language.FILTERS)) for width in language.WIDTHS]
    model = language.LanguageModel(["a", "b"], filters, generator.normal(size=(len(filters) * language.FILTERS, 2)), np.zeros(2))
    text = prose(5, 150)
    found = language.predict_texts(text_bytes(pa.array(["x", text])), model)
    logits = []
    for start in range(0, len(text), language.WINDOW_BYTES):
        data = text.encode()[start : start + language.WINDOW_BYTES + 3].ljust(language.WINDOW_BYTES + 3, b"\0")
        pooled = [
            max(0, *(sum(table[j, data[at + j], f] for j in range(width)) for at in range(language.WINDOW_BYTES)))
            for width, table in zip(language.WIDTHS, filters)
            for f in range(language.FILTERS)
        ]
        logits.append(np.array(pooled) @ model.output)
    share = np.exp(np.mean(logits, axis=0))
    assert found["score"][1] == pytest.approx(max(share / share.sum()), rel=1e-6)


def odd_documents(spark, n):
    """Null ids, null and empty texts, repeated rows, and columns named like the operators' own."""
    rows = [(None if i % 9 == 8 else i % 40, [None, "", prose(i % 30, 30)][min(i % 7, 2)], "en", 1.0, "x", True) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, row string, label boolean")


@pytest.mark.parametrize("n_docs, n_labels", [(0, 0), (80, 0), (0, 20), (80, 20)])
def test_scores_with_few_or_no_labels(spark, n_docs, n_labels):
    """Without labels, or without documents, every operator still answers for each row."""
    docs = odd_documents(spark, n_docs)
    labels = spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(n_labels)], "doc_id long, quality int, toxic int")
    toxic = toxicity.score(docs, toxicity.fitted(docs, labels)).collect()
    good = quality.score(docs, quality.fit(sample_labelled(docs, labels.selectExpr("doc_id", "quality as label"), 10))).collect()
    spoken = language.predict(docs, language.fit(sample_labelled(docs, labels.selectExpr("doc_id", "'en' as label"), 10))).collect()
    assert len(toxic) == len(good) == len(spoken) == n_docs
    assert all(0 <= r.score <= 1 for r in [*toxic, *good, *spoken])
    if not n_labels:
        assert len({r.score for r in toxic}) <= 1 and len({r.score for r in good}) <= 1 and {r.lang for r in spoken} <= {"und"}


@pytest.mark.parametrize("n", [0, 60])
def test_all_stages_on_odd_rows(spark, scratch, n):
    docs = odd_documents(spark, n)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(n // 3)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(3, 30)), (2, None)][:n], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, scratch)
        if name != "packing":
            assert docs.columns == before.columns
    packed = docs.collect()
    assert (len(packed) > 0) == (n > 0)
    # The benchmark item is a text of the document with this id; its other text is empty.
    assert sum(r.length for r in packed if r.doc_id == 3) == min(n, 1)


def test_rare_labels_have_examples(spark):
    docs = documents(spark, [prose(i, 30) for i in range(600)])
    labels = spark.range(600).selectExpr("id as doc_id", "if(id < 3, 'rare', 'common') as label")
    found = sample_labelled(docs, labels, 50).groupBy("label").count().collect()
    assert dict(map(tuple, found)) == {"rare": 3, "common": 50}
