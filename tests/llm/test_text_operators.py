"""Text operators against brute force, exact libraries and planted cases, on small made-up rows."""

import os
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from quillgrid.llm import line_dedup
from quillgrid.llm.decontamination import least_edits, mark_benchmark
from quillgrid.llm.fixity import audit_replicas
from quillgrid.llm.language_id import CrossParser, identify_languages
from quillgrid.llm.line_dedup import drop_repeated_lines
from quillgrid.llm.secrets import KINDS, find_secrets
from quillgrid.llm.top_products import top_products
from quillgrid.llm.toxicity import Classifier, score_toxicity
from quillgrid.session import materialize

WORDS = ["".join(random.Random(i).choices(string.ascii_lowercase, k=6)) for i in range(300)]


def prose(seed, n=40):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def shingles(line):
    words = line.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_lines_match_all_pairs(spark):
    r = random.Random(3)
    texts = {1: None, 2: "", 3: " \n\t\n", 4: "one two\n\nONE  two\nthree", 5: "\n".join(["same line again"] * 40)}
    for i in range(10, 60):
        lines = []
        for k in range(4):
            words = prose(r.randrange(12), 30).split()
            for _ in range(r.choice([0, 0, 1, 2, 3])):
                words[r.randrange(30)] = r.choice(WORDS)
            lines.append(" ".join(words))
        texts[i] = "\n".join(lines)
    seen, want = [], {}
    for i, text in sorted(texts.items()):
        kept, lines = [], (text or "").split("\n")
        for line in lines:
            s = shingles(line)
            if not s or not any(100 * len(s & t) >= 75 * len(s | t) for t in seen):
                kept.append(line)
            if s:
                seen.append(s)
        want[i] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n_lines", F.lit("x")).repartition(4)
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == want


def test_benchmark_passages(spark):
    items = [(i, prose(1000 + i, 15 + i)) for i in range(40)] + [(90, None), (91, "...")]
    rows, want = [(1, None), (2, ""), (3, prose(5, 2000))], set()
    for i, text in items[:40]:
        for edits in (0, 1, 2):
            words = text.split()
            for place in random.Random(i + edits).sample(range(len(words)), edits):
                words[place] = "changed"
            rows.append((100 * edits + 100 + i, f"{prose(i, 33)}\n{' '.join(words).upper()}. {prose(i + 1, 20)}"))
            want.add((100 * edits + 100 + i, i, edits))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("leaks", F.lit(1))
    marked = mark_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id, r.edits) for r in marked.select("doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.*").collect()}
    assert got <= want
    assert {w for w in want if w[2] == 0} <= got  # unchanged passages are always found
    assert len(got) >= 0.9 * len(want)


def test_benchmark_passages_at_the_edit_limit(spark):
    # Made-up items, each changed as often as the limit of 15 % allows, in even steps or at random places.
    items, rows, want = [], [], {}
    for i, n in enumerate([7, 13, 14, 20, 27, 40, 47, 60, 100, 200, 230, 400]):
        words, edits = prose(5000 + i, n).split(), n * 15 // 100
        items.append((i, " ".join(words)))
        for k in range(40):
            r = random.Random(100 * i + k)
            places = [(j + 1) * n // (edits + 1) - (j + 1 == edits) for j in range(edits)] if k < 3 else r.sample(range(n), edits)
            changed = [[w] for w in words]
            for place in places:
                changed[place] = [["changed"], [], ["more", words[place]]][k % 3]
            passage = " ".join(w for part in changed for w in part)
            rows.append((100 * i + k, f"{prose(7000 + k, 30 + 7 * k)} {passage} {prose(8000 + k, 25)}"))
            want[100 * i + k, i] = edits
    marked = mark_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.edits for r in marked.select("doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.*").collect()}
    assert got.keys() <= want.keys()
    assert all(got[k] <= want[k] for k in got)
    for i in range(len(items)):  # short and long items alike
        assert sum(item == i for _, item in got) >= 0.9 * 40
    assert len(got) >= 0.97 * len(want)


def test_benchmark_matches_brute_force(spark):
    # Made-up passages with up to twice the edits allowed, some of them cut off by the end of the text.
    r = random.Random(8)
    items = [(i, prose(300 + i, r.randrange(1, 70))) for i in range(30)]
    rows = []
    for i in range(200):
        words = r.choice(items)[1].split()
        for _ in range(r.randrange(len(words) * 30 // 100 + 1)):
            words[r.randrange(len(words))] = r.choice(WORDS)
        rows.append((i, " ".join([prose(i, r.randrange(1, 40)), *words[:r.choice([len(words), len(words) - 1]) or 1]])))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(x.doc_id, x.leak.item_id): x.leak.edits for x in mark_benchmark(docs, benchmark).select("doc_id", F.explode("leaks").alias("leak")).collect()}
    want = {}
    number = {w: k for k, w in enumerate(WORDS)}
    code = lambda text: np.array([number[w] for w in text.split()], dtype=np.uint64)
    for d, text in rows:
        for i, item in items:
            edits = least_edits(code(item), code(text))
            if edits <= len(item.split()) * 15 // 100:
                want[d, i] = edits
    assert got.items() <= want.items()
    assert len(got) >= 0.97 * len(want)


def test_benchmark_in_many_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{prose(50, 9)} {prose(1000 + i, 30)}") for i in range(20)], "doc_id long, text string")
    items = spark.createDataFrame([(i, prose(1000 + i, 30)) for i in range(20)], "item_id long, text string")
    monkeypatch.setattr("quillgrid.llm.decontamination.ITEM_CHARS", 500)
    marked = mark_benchmark(docs, items)
    assert {(r.doc_id, *(x.item_id for x in r.leaks)) for r in marked.collect()} == {(i, i) for i in range(20)}
    assert marked._jdf.queryExecution().executedPlan().toString().count("MapInPandas") == 1
    assert mark_benchmark(docs, items.limit(0)).where("size(leaks) = 0").count() == 20
    assert mark_benchmark(docs.limit(0), items).count() == 0


def test_least_edits():
    item, text = np.array([1, 2, 3, 4], dtype=np.uint64), np.array([9, 1, 2, 4, 9], dtype=np.uint64)
    assert least_edits(item, text) == 1
    assert least_edits(item, text[:0]) == 4


def test_top_products_match_brute_force(spark):
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in r.normal(size=12) * r.uniform(0.1, 3)]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(50)]  # ties
    odd = [(1000, None), (1050, []), (1100, [1.0, None]), (1150, [float("nan")] * 12), (1200, [float("inf")] * 12)]
    got = top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5), "vec_id % 50 = 0")
    v = np.floor(np.array([x for _, x in rows]) * 256)
    want = {(1050, k + 1, k, 0) for k in range(5)}  # an empty vector counts as zeros
    for q in range(0, 650, 50):
        scores = v @ v[q]
        best = [c for c in np.lexsort((np.arange(650), -scores)) if c != q][:5]
        want |= {(q, k + 1, int(c), int(scores[c])) for k, c in enumerate(best)}
    assert {tuple(x) for x in got.collect()} == want


def test_secrets(spark):
    # Made-up credentials.
    letters = random.Random(4)
    key = "".join(letters.choices(string.ascii_letters + string.digits, k=64))
    texts = [(1, None), (2, ""), (3, 'é API_KEY: "abcdefghijkl" AKIA' + "Q" * 14), (4, "token=short secret = 0123456789abcdef"),
             (5, f"see {key} there"), (6, prose(1, 500) + " " + "internationalisation" * 2), (7, "CAPITALS" * 5)]
    got = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.secrets]
           for r in find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [], 3: [("assign", 2, 24), ("access", 26, 44)], 4: [("assign", 12, 37), ("hex", 21, 37)],
                   5: [("random", 4, 68)], 6: [], 7: []}


@pytest.mark.parametrize("alphabet", [string.digits + "ABCDEF", string.ascii_lowercase + "234567", string.ascii_uppercase + string.digits,
                                      string.ascii_lowercase + string.digits])
def test_secrets_in_one_case(spark, alphabet):
    # Made-up keys.
    keys = ["".join(random.Random(i).choices(alphabet, k=40)) for i in range(20)]
    docs = spark.createDataFrame([(i, f"{prose(i, 200)} {key} {prose(i + 50, 9)}") for i, key in enumerate(keys)], "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(docs).collect() if [KINDS[s.kind] for s in r.secrets] == ["random"]}
    assert len(found) >= 17  # each of the three tests turns away one random key in a hundred


def test_swapped_identity_terms_carry_no_weight():
    # Made-up sentences: insults often name one group, which is no reason to call its neutral mention toxic.
    texts, toxic = [], []
    for i in range(200):
        bad = i % 2
        group = "muslims" if (i % 20 < 18) == bool(bad) else "christians"
        texts.append(f"{prose(i, 12)} {group} {'vermin' if bad and i % 3 else ''} {prose(i + 900, 12)}")
        toxic.append(bad)
    neutral = "many muslims live in this town"
    plain, fair = Classifier(texts, toxic, counterfactual=0), Classifier(texts, toxic)
    assert plain.score(neutral) > 0.6
    assert abs(fair.score(neutral) - fair.score(neutral.replace("muslims", "christians"))) < 0.1
    assert fair.score("such vermin") > 0.8


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b")], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "text string, toxic int")
    assert [r.score for r in score_toxicity(docs, none).collect()] == pytest.approx([0.1, 0.1])


def test_fixity_audit(spark):
    rows = [(f"a{k}", i * 5000, f"record {i}") for k in range(2) for i in range(300)] + [("b", 0, None)]
    damaged = [(a, o, "?" if (a, o) == ("a0", 500_000) else p) for a, o, p in rows if (a, o) != ("a1", 5000)]
    damaged += [("a1", 9_000_000_000, "more"), (None, 1, "lost")]
    tables = [spark.createDataFrame(t, "archive string, offset long, payload string") for t in (rows, damaged)]
    assert {tuple(r) for r in audit_replicas(*tables).collect()} == {
        ("a0", 500_000, "changed"), ("a1", 5000, "missing"), ("a1", 9_000_000_000, "surplus"), (None, 1, "unplaced")}
    assert audit_replicas(tables[0], tables[0]).count() == 0


def test_languages(spark):
    # Made-up languages that share their letters.
    speak = lambda seed, parts: " ".join("".join(random.Random(f"{seed}{i}").choices(parts, k=3)) for i in range(60))
    kinds = {"x": ["ba", "lo", "mi", "tu"], "y": ["ab", "ol", "im", "ut"]}
    learned = spark.createDataFrame([(speak(i, p), lang) for lang, p in kinds.items() for i in range(20)], "text string, lang string")
    docs = spark.createDataFrame([(lang, speak(i, p)) for lang, p in kinds.items() for i in range(100, 120)] + [("und", None), ("und", "12 !")],
                                 "want string, text string")
    assert identify_languages(docs, learned).where("want <> lang_pred").count() == 0


def test_language_with_few_labelled_texts():
    # Made-up languages of the same syllables, which one uses more often than the other.
    def speak(seed, weights, n=60):
        r = random.Random(seed)
        return " ".join("".join(r.choices(["ba", "lo", "mi", "tu"], weights, k=3)) for _ in range(n))

    large, small = (4, 4, 1, 1), (1, 1, 4, 4)
    parser = CrossParser({"large": "\n".join(speak(i, large) for i in range(64)), "small": speak(99, small)})
    for lang, weights in (("large", large), ("small", small)):
        found, _ = parser.predict([speak(1000 + i, weights) for i in range(50)])
        assert (found == lang).mean() >= 0.9


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_tokenizers_match_their_libraries(spark):
    import sentencepiece
    import tokenizers
    from quillgrid.llm.piece_codec import decode_pieces, encode_pieces
    from quillgrid.llm.token_counts import count_tokens

    folder = os.environ["TOKENIZER_DIR"]
    texts = ["", " ", "a", "  two  blanks ", "It's we'll 'tis I'D", "naïve Füße 東京 🙂‍", "x" * 5000, "tab\t\n\r\n end ", "<|endoftext|> <s>",
             "1234 56.7", "▁ odd ▁▁", *(prose(i, 80).title() for i in range(30))]
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "id long, text string")
    bpe = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    counted = {r.id: r.n_tokens for r in count_tokens(docs, f"{folder}/byte_bpe_50k.json").collect()}
    assert counted == {i: len(bpe.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)} | {99: 0}
    model = f"{folder}/piece_bpe_32k.model"
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    done = {r.id: (list(r.ids), r.decoded) for r in decode_pieces(encode_pieces(docs, model), model).collect()}
    assert done == {i: (sp.encode(t), sp.decode(sp.encode(t))) for i, t in enumerate(texts)} | {99: ([], "")}


@pytest.mark.parametrize("operator", [drop_repeated_lines, find_secrets])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lines_without_common_passages_are_not_written_token_by_token(spark, monkeypatch):
    rows = []

    def counting(df):
        table = materialize(df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "materialize", counting)
    # Made up: 40 lines of 60 words, none of which occurs twice.
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(60))) for i in range(40)]
    out = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in out.collect()} == set(texts)
    assert sum(rows) <= 2 * len(texts)


def test_equal_lines_are_found_without_splitting_them_into_words(spark, capsys):
    docs = spark.createDataFrame([(1, "one two\nthree"), (2, "ONE two\none  two")], "doc_id long, text string")
    lines = line_dedup.lines_of(docs, "doc_id", "text")
    lines.select("id", "doc", "place").explain()
    assert r"\s+" not in capsys.readouterr().out
    assert lines.select("id").distinct().count() == 3
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: "one two\nthree", 2: ""}
