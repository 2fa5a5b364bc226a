"""Tokens, pages, source mix, scans and quality models on small invented rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import byte_pairs, main_text, mixing, passages, personal_data, quality_rules, secret_scan
from marquee.llm.words import split_words

TEXTS = [None, "", " ", "it's 3 o'clock\n\n  now ", "Ünï çödé 漢字 🙂" * 9000, "a1b2" * 40_000, " \n" * 3000, "word " * 30_000]


def test_token_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    found = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    with open(byte_pairs.default_rank_path(), "rb") as file:
        encoding = byte_pairs.tokenizer(file.read())
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        assert bytes(row["decoded"]) == text.encode()
        assert row["token_ids"] == encoding.encode_ordinary(text)
    in_one_pass = byte_pairs.encode(docs, decoded_column="decoded").collect()
    assert sorted(in_one_pass) == sorted(found)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>Hi", ""),
        (
            "<body><nav><a href=x>Home</a></nav><div class='ad'>Buy this and that of the best</div><article><h1>On &amp; off</h1>"
            "<p>The  cat\nis on the <b>mat</b> and the dog is in the house with all of the other animals.<p>So it is.</p>"
            "<aside>More of the same</aside><section id=comments><p>I like it</section></article><footer>All rights",
            "On & off The cat is on the mat and the dog is in the house with all of the other animals. So it is.",
        ),
        ("<div class='content has-sidebar'><div class='post no-comments'><article><p>Short.</p></article></div></div>", "Short."),
        ("<div class='sidebar'><article><p>Short.</p><div class=ad>Buy</div></article></div><div class=site-footer>All</div>", "Short."),
        ("<main><p>Short.</p></main><div id=comments><article><p>I like it</article></div>", "Short."),
        ("<nav>Меню</nav><div><h1>Море</h1><p>" + "Сегодня над морем стоит туман. " * 4 + "</div>", "Море" + " Сегодня над морем стоит туман." * 4),
        ("<article><p>Short.</p><script>if (a<b) '</p>'</script><!-- no --><p>Too.</p></article><form>Name</form>", "Short. Too."),
        ("<article><p>Short.</p><svg class=i /><p>Too.</p><svg><text>No</text></svg></article>", "Short. Too."),
        ("<form><nav>Home</nav><article><p>Short.</p><form>Name</form></article></form>", "Short."),
        ("<article><div class='w-full hidden md:block'>Short.</div><div hidden>No</div><p style='display: none'>No</article>", "Short."),
        ("<nav>Home</nav><noscript><article><p>Short.</p></article></noscript>", "Short."),
        ("<article><p class=ad>Buy<ul><li class=ad>Buy<li>One<ul><li>Two</ul><li>Three</ul></article>", "One Two Three"),
        ("<article><table><tr><td class=ad>Buy<td>One<tr class=ad><td>Buy<tr><td>Two</table></article>", "One Two"),
    ],
)
def test_page_text(page, text):
    assert main_text.page_text(page) == text


def test_unmatched_tags_take_linear_time():
    start = time.process_time()
    assert main_text.page_text("<div>" * 16_000 + "</b>" * 16_000 + "<p>x" * 16_000) == ""
    assert time.process_time() - start < 3


def test_mix_meets_targets(spark):
    pick = random.Random(2)
    rows = [(i, "w " * pick.randrange(300), ["a", "b", "c", None][min(i % 7, 3)], 7) for i in range(3000)]
    rows += [(3000, None, "a", 7), (None, "", "z", None), (5, rows[5][1], rows[5][2], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix(docs).toPandas()
    assert len(found) == len(rows)
    assert found["copies"].between(0, 2).all()
    found["taken"] = found["copies"] * found["size"]
    sums = found.groupby("target")["taken"].sum()
    assert sums.index.to_numpy() == pytest.approx(sums.to_numpy(), rel=0.01, abs=1)
    assert sum(sums.index) == pytest.approx(1.5 * found["size"].sum())
    assert mixing.mixed(docs).count() == found["copies"].sum()
    assert mixing.mix(docs.limit(0)).isEmpty()


def test_pattern_spans():
    # Invented credentials and addresses.
    text = 'é API_KEY: "abc" Token="abcdef12" AKIA' + "Q" * 16 + " " + "0f" * 12
    assert secret_scan.pattern_spans(text) == [("assign", 17, 32), ("access", 34, 54), ("hex", 55, 79)]
    text = "é a.b@c.de, @x.y 1.2.3.4.5.6.7.300 +1 (555) 010-9999 or 4111-1111 1111 1111 a@b"
    found = [(kind, text[start:end]) for kind, start, end in personal_data.pattern_spans(text)]
    assert found == [
        ("email", "a.b@c.de"),
        ("ip", "1.2.3.4"),
        ("card", "4111-1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    # Numbers with only spaces between them are one match, too long for either kind.
    assert personal_data.pattern_spans("+1 (555) 010-9999 4111-1111 1111 1111") == []


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose, shouting as its bad kind, and secrets and personal data in some texts."""
    pick = random.Random(9)

    def word():
        return "".join(pick.choices("aeinorst", k=pick.randrange(2, 8)))

    rows = []
    for i in range(600):
        words = [word() for _ in range(pick.randrange(60, 150))]
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words]
        elif i % 3 == 1:
            words[30] = f'token = "{pick.getrandbits(128):032x}"'
            words[50] = f"{words[50]}.{i}@mail.example.com"
        rows.append((i, " ".join(words), int(i % 3 > 0)))
    rows += [(700, None, 1), (701, "", None), (None, "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_models_on_held_out_rows(labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "quality")
    scores = passages.score(docs, passages.fit(docs, labels)).toPandas().merge(labels.toPandas().dropna(), on="doc_id")
    rules = quality_rules.apply_rules(docs, quality_rules.fit(docs, labels)).toPandas().merge(labels.toPandas().dropna(), on="doc_id")
    long = scores["doc_id"] < 600
    assert ((scores["score"] >= 0.3) == (scores["quality"] == 1))[long].mean() > 0.97
    assert (rules["kept"] == (rules["quality"] == 1))[rules["doc_id"] < 600].mean() > 0.97
    assert scores["score"].between(0, 1).all()
    assert passages.fit(docs.limit(0), labels) is None


def test_scans_keep_pattern_spans(labelled):
    docs = labelled.select("doc_id", "text")
    for scan in (secret_scan, personal_data):
        found = scan.scan(docs, scan.fit(docs)).collect()
        assert len(found) == labelled.count()
        for row in found:
            assert set(row["patterns"].split(",")) - {""} <= set(row["found"].split(","))
        assert scan.fit(docs.limit(0)) is None


def test_secrets_of_letters_or_digits_only():
    # An invented passphrase and numeric key, and a field that tags every word.
    texts = ["(correcthorsebatterystaplecorrect) a 83920174650192837465839201746501"]
    model = {name: np.zeros((size, 3), np.float32) for name, size in secret_scan.TABLES.items()}
    model |= {"bias": np.array([0, 1, 0], np.float32), "moves": np.zeros((3, 3), np.float32)}
    found = secret_scan.tagged_spans(texts, split_words(pa.array(texts)), model)
    assert found == [[("model", 1, 33), ("model", 37, 69)]]


def test_personal_data_model_finds_spans_by_itself(labelled):
    docs = labelled.select("doc_id", "text")
    model = personal_data.fit(docs)
    texts = [r["text"] for r in labelled.where("doc_id % 3 = 1 and doc_id < 300").collect()]
    found = personal_data.model_spans(texts, model)
    hits = [any(s in spans for s in personal_data.pattern_spans(t) if s[0] == "email") for t, spans in zip(texts, found, strict=True)]
    assert sum(hits) > 0.9 * len(hits)


def test_personal_data_model_reads_whole_texts(labelled, monkeypatch):
    model = personal_data.fit(labelled.select("doc_id", "text"))
    # Invented addresses that no fixed pattern marks, far longer than the samples' on both sides of the "@".
    addresses = ["info@münchner-verkehrsgesellschaft.de", "straßenbahnauskunft.innenstadt@münchner-verkehrsgesellschaft.de"]
    filler = "nistra oesan rient aos stoi " * 20
    texts = [f"{filler}{address} {filler}" for address in addresses] + [f"{filler}anna (at) tonirase (dot) org {filler}"]
    found = personal_data.model_spans(texts, model)
    assert [[text[a:b] for _, a, b in spans] for text, spans in zip(texts, found, strict=True)] == [
        *([address] for address in addresses),
        ["anna (at) tonirase (dot) org"],
    ]
    texts += [r["text"] for r in labelled.where("doc_id < 60").collect()] + ["", "1", "a1b2" * 50, filler + "7"]
    found = personal_data.model_spans(texts, model)
    monkeypatch.setattr(personal_data, "untagged", lambda scores, moves: scores[:, 0, 0] > float("inf"))
    assert personal_data.model_spans(texts, model) == found  # every window is read


def test_words_match_plain_split():
    texts = ["a b", "", None, "c d\x0be", "long" * 400_000 + " x", "tail"]
    words = split_words(pa.array(texts))
    plain = [w for t in texts for w in (t or "").encode().split()]
    assert [words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends, strict=True)] == plain
    assert len(set(words.hashes.tolist())) == len(set(plain))


def test_operators_accept_clashing_columns_and_repeated_rows(spark):
    # Invented rows whose extra columns carry the names that the operators use inside.
    rows = [(1, "a b c", "s", 1, 2.0, "x")] * 3 + [(2, None, None, None, None, None), (None, "", "s", 1, 2.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, score double, mark string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert passages.accepted(docs, passages.fit(docs, labels), 0.3).collect() == docs.collect()
    assert passages.score(docs, None).count() == len(rows)
    assert quality_rules.apply_rules(docs, quality_rules.fit(docs, labels)).where("base_failed").count() == len(rows)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mix(docs).count() == len(rows)
    assert secret_scan.scan(docs, None).where("found = ''").count() == len(rows)
    assert personal_data.scan(docs, None).where("found = ''").count() == len(rows)
    assert byte_pairs.encode(docs).columns == [*docs.columns, "token_ids"]
    pages = spark.createDataFrame([(1, "u", None, "old"), (1, "u", None, "old")], "page_id long, url string, html string, text string")
    assert [r["text"] for r in main_text.extract(pages).collect()] == ["", ""]


def test_operators_accept_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert passages.accepted(docs, passages.fit(docs, labels), 0.3).isEmpty()
    assert quality_rules.apply_rules(docs, quality_rules.fit(docs, labels)).isEmpty()
    assert mixing.mixed(docs).isEmpty()
    assert byte_pairs.encode(docs, decoded_column="decoded").isEmpty()
    assert secret_scan.scan(docs, secret_scan.fit(docs)).isEmpty()
    assert personal_data.scan(docs, personal_data.fit(docs)).isEmpty()
