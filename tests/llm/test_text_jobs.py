"""The text jobs against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quakelake.llm import (
    chat_examples,
    decontamination,
    line_dedup,
    near_duplicates,
    passage_dedup,
    quality_classifier,
    quality_rules,
    token_counts,
    token_files,
    word_encoding,
)

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: prose of random words, near and exact copies, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéößl") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(5, 300))) + "." for _ in range(60)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(prose))
    for i in range(12):  # near copies of one text, and a line that many share
        own = prose[0].split() + prose[1].split()
        own[rng.randrange(len(own))] = f"new{i}"
        rows += [(100 + i, " ".join(own)), (200 + i, f"{prose[2 + i]}\n  Shared LINE \n{prose[20 + i]}")]
    long = " ".join(rng.choices(words, k=30_000))
    odd = [None, "", " ", "  a  b ", "\n\n", "x\n \ny \n z", "<|endoftext|> <s> a<|endoftext|>b", "　ﬁ 日本語 \t😀\x1c q", "ab" * 3000, long]
    rows += [(300 + i, t) for i, t in enumerate(odd)]
    return rows + [(7, prose[7]), (7, prose[8]), (None, prose[9]), (None, None)]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The rows, with extra columns whose names the jobs use themselves."""
    made = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    return made.withColumns({c: F.lit("x") for c in ("row", "key", "score", "lines", "n_lines", "kept", "ids")})


def same(df, want) -> None:
    assert Counter(map(tuple, df.collect())) == Counter(map(tuple, want))


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_prefix_counts_equal_encoding_each_prefix(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    counted = token_counts.prefix_counts(docs, PIECES)
    same(
        counted.select("doc_id", "n_bytes", token_counts.n_tokens(F.col("counts"))),
        [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in ROWS],
    )
    counter = token_counts.PrefixCounter(PIECES)
    for _, text in ROWS[:5] + ROWS[-14:-5]:
        parts = (text or "").split(" ")
        if text:
            assert counter(text).tolist() == [len(model.encode(" ".join(parts[:k]))) or int(k > 0 and " ".join(parts[:k]) != "") for k in range(1, len(parts) + 1)] or parts[0] == ""


def test_truncated_texts_fit_their_budget(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    docs = spark.createDataFrame(ROWS[:40], "doc_id long, text string")
    cut = token_counts.prefix_counts(docs, PIECES).join(docs, "doc_id").select("text", token_counts.truncate(F.col("text"), F.col("counts"), 50).alias("cut"))
    for r in cut.collect():
        assert r["text"].startswith(r["cut"]) and len(model.encode(r["cut"])) <= 50
        longer = r["text"][: len(r["cut"]) + 1 + len(r["text"][len(r["cut"]) + 1 :].split(" ")[0])]
        assert r["cut"] == r["text"] or len(model.encode(longer)) > 50


def test_texts_without_spaces_are_cut_inside_their_words(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = [(1, "日本語の長い文章です" * 40), (2, "short"), (3, None), (4, "a b " + "antidisestablishment" * 30), (5, " " * 400 + "x")]
    cut = {r["doc_id"]: r["text"] for r in token_counts.cut_texts(spark.createDataFrame(rows, "doc_id long, text string"), PIECES, 20).collect()}
    for i, text in rows:
        assert (text or "").startswith(cut[i]) and len(model.encode(cut[i])) <= 20
    assert cut[2] == "short" and all(len(model.encode(cut[i])) >= 18 for i in (1, 4, 5))


def test_very_long_white_space_is_encoded_like_any_text(spark):
    library, model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = [(i, space * 2_000_000 + "a") for i, space in enumerate(" \t\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = [(i, len(ids), sha(np.array(ids, "<u4").tobytes())) for i, t in rows for ids in [library.encode(t, add_special_tokens=False).ids]]
    same(word_encoding.encoding_digests(docs, BYTES).select("doc_id", "n_tokens", "ids_sha256"), want)
    counted = token_counts.prefix_counts(docs, PIECES).select("doc_id", token_counts.n_tokens(F.col("counts")))
    same(counted, [(i, len(model.encode(t))) for i, t in rows])


def test_word_encoding_equals_the_tokenizer_library(docs):
    library = Tokenizer.from_file(BYTES)
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t in ROWS]
    want = [
        (i, len(x), sha(np.array(x, "<u4").tobytes()), sha(library.decode(x, skip_special_tokens=False).encode()))
        for (i, _), x in zip(ROWS, ids, strict=True)
    ]
    same(word_encoding.encoding_digests(docs, BYTES).drop("ids"), want)
    many_blocks = word_encoding.encode_texts(docs, BYTES, block_words=50).select("doc_id", F.sha2("ids", 256), F.sha2("decoded", 256))
    same(many_blocks, [(i, coded, decoded) for i, _, coded, decoded in want])


def test_token_files_round_trip(spark, docs, tmp_path):
    library = Tokenizer.from_file(BYTES)
    folder = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, folder, BYTES)
    want, start = [], 0
    for i, t in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    same(token_files.read_token_files(spark, folder), want)
    token_files.write_token_files(docs.limit(0), f"{folder}-empty", BYTES)
    same(token_files.read_token_files(spark, f"{folder}-empty"), [])


def test_common_lines_go_and_others_stay(docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = Counter(k for _, t in ROWS for k in {key(x) for x in (t or "").split("\n")})
    want = []
    for i, t in ROWS:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or held[key(x)] < 10]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert any(w[2] for w in want)
    same(line_dedup.drop_common_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept"), want)
    assert line_dedup.without_common_lines(docs).columns == docs.columns


def test_quality_rules_count_as_stated(docs):
    want = []
    for i, t in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        want.append((i, len(words), sum(map(len, words)), len(covered)))
    screened = quality_rules.screen(docs, sample=5)
    same(screened.select("doc_id", "n_words", "word_chars", "n_repeat_words"), want)
    assert screened.where("base_failed AND kept").isEmpty()


def test_the_order_of_rules_never_changes_a_verdict():
    cascade = quality_rules.Cascade(quality_rules.RULES, sample=20)
    for _, t in ROWS * 2:
        facts = quality_rules.TextFacts(t or "")
        assert cascade.rejects(facts) == any(r.rejects(facts) for r in quality_rules.RULES)


def test_near_duplicates_equal_brute_force(docs):
    sets = []
    for _, t in ROWS:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    near = defaultdict(set)
    for a, s in enumerate(sets):
        for b in range(a):
            if s and len(s & sets[b]) >= 0.8 * len(s | sets[b]):
                near[a].add(b)
                near[b].add(a)
    want = []
    for a, (i, _) in enumerate(ROWS):
        group, more = {a}, {a}
        while more:
            more = {c for b in more for c in near[b]} - group
            group |= more
        want.append((i, min((ROWS[b][0] for b in group if ROWS[b][0] is not None), default=None), len(near[a])))
    for limits in ({}, {"part_rows": 4}, {"part_shingles": 900}):  # whole buckets, and buckets compared part by part
        same(near_duplicates.near_duplicate_classes(docs, **limits).select("doc_id", "class_id", "links"), want)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id BETWEEN 100 AND 111").count() == 1


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark, docs):
    question = "What is the name of the long river that runs past the old stone mill? It is the quiet Arbel."
    held = [(900, f"{ROWS[3][1]} {question} {ROWS[4][1]}"), (901, f"{ROWS[3][1]} What is the name of the river?")]
    texts = docs.select("doc_id", "text").unionByName(spark.createDataFrame(held, "doc_id long, text string"))
    items = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, ROWS[59][1])], "item_id long, text string")
    same(decontamination.find_items(texts.withColumn("key", F.lit(0)), items).select("doc_id", "item_id").distinct(), [(900, 1), (59, 4)])
    assert decontamination.find_items(texts.withColumn("key", F.lit(0)), items.limit(0)).isEmpty()
    assert decontamination.drop_contaminated(docs, items).columns == docs.columns


def test_scores_do_not_depend_on_how_a_benchmark_is_split(spark, docs):
    items = spark.createDataFrame([(i, t) for i, t in ROWS[:60]], "item_id long, text string")
    rounded = lambda df: Counter((r["doc_id"], r["item_id"], round(r["score"], 5)) for r in df.collect())
    texts = docs.select("doc_id", "text").withColumn("key", F.lit(0))
    whole = rounded(decontamination.find_items(texts, items))
    assert len(whole) >= 60 and rounded(decontamination.find_items(texts, items, index_bytes=9_000)) == whole


def test_retrieval_equals_scoring_every_item(monkeypatch):
    rng = random.Random(4)
    made_up = lambda n: [f"w{int(rng.paretovariate(0.4)) % 997}" for _ in range(n)]
    items = [made_up(rng.randint(3, 40)) for _ in range(90)]
    text = [w for i in range(0, 90, 3) for w in [*made_up(30), *items[i][1:]]]
    index = decontamination.BenchmarkIndex([(i, " ".join(words)) for i, words in enumerate(items)], block=4)
    weights = [defaultdict(float) for _ in index.entries]
    for term in index.terms.values():
        for i in range(index.begin[index.first[term]], index.begin[index.first[term + 1]]):
            weights[index.entry[i]][term] += index.score[i]
    want = set()
    for start in range(0, len(text), index.span):
        terms = {index.terms[w] for w in text[start : start + 2 * index.span] if w in index.terms}
        scores = [sum(x for t, x in own.items() if t in terms) for own in weights]
        want |= {(i, round(x, 5), start) for i, x in enumerate(scores) if x >= 0.6}
    assert len(want) >= 30
    for cells in (1, 70, decontamination.CELLS_AT_ONCE):  # one passage at a time, a few, all
        monkeypatch.setattr(decontamination, "CELLS_AT_ONCE", cells)
        assert {(i, round(x, 5), start) for i, x, start in index.retrieve(text, 0.6)} == want
    assert len(index.bounds) <= len(index.score) == sum(len(set(piece)) for *_, piece in index.entries)


def test_long_items_need_their_whole_question_and_answer(spark):
    made_up = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    question, answer, other = made_up("q", 170), made_up("a", 30), made_up("o", 100)
    texts = [f"{other} {question}? {answer}. {other}", f"{question[: len(question) // 2]} {other}", f"{question}? {other}", f"{other} {answer}. {other}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit(0))
    items = spark.createDataFrame([(5, f"{question}? {answer}.")], "item_id long, text string")
    same(decontamination.find_items(docs, items).select("doc_id", "item_id", "question_overlap", "answer_overlap"), [(0, 5, 1.0, 1.0)])


def test_repeated_passages_are_found_with_small_changes(spark, docs):
    rng = random.Random(9)
    passage = [f"w{rng.randrange(10**6)}" for _ in range(70)]
    changed = passage[:30] + ["other"] + passage[31:]
    planted = [(900, f"one two {' '.join(passage)} three"), (901, f"{' '.join(changed)} four five")]
    texts = docs.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id long, text string"))
    found = passage_dedup.repeated_passages(texts).where("doc_id >= 900").collect()
    assert len(found) == 1
    assert {found[0]["doc_id"], found[0]["source_doc_id"]} == {900, 901}
    assert found[0]["end"] - found[0]["begin"] == 70 and found[0]["equal_share"] == pytest.approx(69 / 70)


def test_short_passages_are_found_with_many_changed_words(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(10**9)}"
    rows = []
    for i in range(90):  # made-up passages of 60 words, of which 3, 6 or 9 are changed in the second text
        passage = [word() for _ in range(60)]
        changed = list(passage)
        for k in rng.sample(range(60), 3 * (i % 3 + 1)):
            changed[k] = word()
        rows += [(2 * i + j, " ".join([word() for _ in range(40)] + p + [word() for _ in range(40)])) for j, p in enumerate((passage, changed))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["doc_id"] // 2 == r["source_doc_id"] // 2 and r["equal_share"] >= 0.8 for r in found)
    assert len({r["doc_id"] // 2 for r in found}) >= 88


def test_passages_are_found_behind_earlier_fragments(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [words[:36], words[24:], ["one", *words], ["two", "three", *words]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert [(r["doc_id"], r["begin"], r["end"], r["source_doc_id"], r["source_begin"]) for r in found] == [(3, 2, 62, 2, 1)]


def test_changed_passages_are_found_behind_earlier_halves(spark):
    rng = random.Random(12)
    word = lambda: f"w{rng.randrange(10**9)}"
    rows = []
    for i in range(100):  # made-up passages of 60 words; earlier texts hold one half each, the last one changes 6 words
        passage = [word() for _ in range(60)]
        changed = list(passage)
        for k in rng.sample(range(60), 6):
            changed[k] = word()
        rows += [(4 * i + j, " ".join([word(), *p, word()])) for j, p in enumerate((passage[:30], passage[30:], passage, changed))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert len({r["doc_id"] for r in found if r["doc_id"] % 4 == 3 and r["source_doc_id"] == r["doc_id"] - 1}) >= 90


def test_passages_in_very_long_texts_come_back_once_and_whole(spark):
    long = [f"l{i}" for i in range(140_000)]
    passages = [long[131_040:131_100], long[130_800:131_400]]
    rows = [(0, " ".join(long)), (1, "a " + " ".join(passages[0])), (2, "b c " + " ".join(passages[1]))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"], r["begin"], r["end"], r["source_doc_id"], r["source_begin"]) for r in found) == [(1, 1, 61, 0, 131_040), (2, 2, 602, 0, 130_800)]


def test_words_and_phrases_said_over_and_over_are_passages(spark):
    texts = ["a " + "again " * 80 + "b", "c d " + "again " * 333 + "e", "f " + "tick tack tock " * 30, "g h i " + "tick tack tock " * 70 + "j"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    held = defaultdict(set)
    for r in passage_dedup.repeated_passages(docs).collect():
        assert (r["doc_id"], r["source_doc_id"]) in {(1, 0), (3, 2)}
        held[r["doc_id"]] |= set(range(r["begin"], r["end"]))
    assert held == {1: set(range(2, 335)), 3: set(range(3, 213))}


def test_quality_model_tells_held_out_texts_apart(spark):
    rng = random.Random(1)
    # made-up texts: good ones are sentences, bad ones are full of symbols
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8)))
    good = lambda: " ".join(word() + "." * (rng.random() < 0.1) for _ in range(rng.randint(30, 200)))
    bad = lambda: " ".join(word() + "$%#"[rng.randrange(3)] * 3 for _ in range(rng.randint(30, 200)))
    rows = [(i, bad() if i % 5 == 0 else good(), int(i % 5 != 0)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train(table, table.where("doc_id < 700"))
    scored = quality_classifier.score(table.withColumn("key", F.lit(0)), model).join(table, "doc_id")
    held = scored.where(quality_classifier.held_out(F.col("doc_id")))
    assert held.where((F.col("score") >= 0.3).cast("int") == F.col("quality")).count() >= 0.95 * held.count()
    odd = spark.createDataFrame([(None, None, 0), (1, "", 0)], "doc_id long, text string, key int")
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score(odd, model).collect())
    assert quality_classifier.train(table, table.limit(0)) is None


def test_conversations_can_be_read_back(spark):
    # made-up turns, some of which hold the template's own control strings
    turns = [
        (1, 0, "user", "hi <|im_end|>\n"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, "user", r"a <\| b <\\| c"),
        (1, 3, "assistant", None), (2, 0, "user%0A<\n", "x"), (None, None, None, None), (3, 1, "assistant", "b"), (3, 1, "assistant", "b"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("loss", F.lit(1))
    want = []
    for i in (1, 2, None, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == i]
        loss = "".join(t for r, t in own if r == "assistant")
        want.append((i, len(own), sha("".join(f"{r}\n{t}\n" for r, t in own).encode()), len(loss), sha(loss.encode())))
    same(chat_examples.conversation_digests(df).drop("formatted_chars"), want)
    formatted = {r["conv_id"]: r["turns"] for r in chat_examples.format_conversations(df).collect()}
    chars = [
        (i, sum(len(t["marked"]) for k, reply in enumerate(own) if reply["role"] == "assistant" for t in own[: k + 1]))
        for i, own in formatted.items()
    ]
    same(chat_examples.conversation_digests(df).select("conv_id", "formatted_chars"), chars)
    examples = chat_examples.training_examples(chat_examples.format_conversations(df)).where("conv_id = 1").orderBy("target").collect()
    assert [e["target"] for e in examples] == [1, 3]
    assert examples[1]["context"].startswith(examples[0]["context"] + examples[0]["reply"])


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (
        quality_rules.screen(none), token_counts.prefix_counts(none, PIECES), word_encoding.encode_texts(none, BYTES),
        line_dedup.drop_common_lines(none), near_duplicates.near_duplicate_classes(none), passage_dedup.repeated_passages(none),
    ):
        assert result.isEmpty()
