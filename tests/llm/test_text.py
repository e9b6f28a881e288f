"""Operators on single texts and pages, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from strata.llm import byte_bpe, decontamination, main_text, pseudonyms, quality_model, repetition_rules, warc

KEY = b"a key made up for the tests"


def rows(spark, texts):
    """Documents with columns whose names clash with those of results."""
    data = [(i, t, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id long, text string, n_words string, token_ids double")


def test_benchmark_passages(spark):
    item = "One, two; three four five six seven eight nine TEN eleven."
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, "Só curto"), (9, None), (None, "?!")], "item_id long, text string")
    texts = [None, "", "é one two-three four five six seven eight nine ten!", "x só CURTO y. só curto", "one two three", item + " z " + item]
    got = {r.doc_id: r for r in decontamination.find_benchmark_text(rows(spark, texts), benchmark).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].items) for i in range(6)] == [
        (0, 0, []), (0, 0, []), (11, 10, ["7"]), (6, 4, ["8"]), (3, 0, []), (23, 22, ["7"]),
    ]
    assert [texts[3][s.first : s.past] for s in got[3].spans] == ["só CURTO", "só curto"]
    assert decontamination.find_benchmark_text(rows(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmarks_of_many_parts_are_searched_whole(spark):
    rng = random.Random(5)
    run = lambda size: " ".join(rng.choice("abcd") + rng.choice("xyz") for _ in range(size))
    items = [run(rng.choice((2, 4, 30, 400))) for _ in range(30)]
    texts = [None, "", *(f"{run(20)}, {rng.choice(items)[30:300]} É {rng.choice(items)}" for _ in range(40))]
    benchmark = spark.createDataFrame([(i % 25, t) for i, t in enumerate(items)], "item_id long, text string")
    whole, parts = (
        sorted(decontamination.find_benchmark_text(rows(spark, texts), benchmark, 4, part_bytes=size).collect(), key=lambda r: r.doc_id)
        for size in (1_000_000, 3000)
    )
    assert whole == parts and sum(r.n_hit > 0 for r in whole) == 40 and max(len(r.items) for r in whole) > 2
    large = spark.createDataFrame([(1, "? " * 1_500_000 + items[0])], "item_id long, text string")
    assert decontamination.find_benchmark_text(rows(spark, [items[0]]), large, 4).first()["items"] == ["1"]
    assert decontamination.find_benchmark_text(rows(spark, []), benchmark, 4, part_bytes=9000).count() == 0


@pytest.mark.parametrize("part_bytes", [1_000_000, 500])
def test_benchmark_words_equal_a_plain_search(spark, part_bytes):
    rng = random.Random(8)
    run = lambda size: "".join(rng.choice(("a", "B", "é", "9", "ab")) + rng.choice((" ", " ", ", ", "-")) for _ in range(size))
    items = [run(rng.choice((1, 3, 5, 9, 40))) for _ in range(15)] + [None, "", "?!"]
    texts = [None, "", "!", *(run(rng.randint(1, 60)) + rng.choice(items[:15]) + run(3) for _ in range(40))]
    texts += texts[3:6]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_text(rows(spark, texts), benchmark, 5, part_bytes=part_bytes).collect()}
    wanted = [(str(i), w[k : k + 5]) for i, w in enumerate(map(words, items)) for k in range(max(1, len(w) - 4)) if w]
    for i, own in enumerate(map(words, texts)):
        found = [(item, k, len(run)) for item, run in wanted for k in range(len(own)) if own[k : k + len(run)] == run]
        hit = {k + j for _, k, size in found for j in range(size)}
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(own), len(hit), sorted({item for item, _, _ in found}))


def test_tokens_equal_the_library_and_decode_back(spark):
    ranks = byte_bpe.read_ranks()
    rng = random.Random(1)
    texts = [None, "", "a" * 300, " " * 90, "yy's 12  \n\n don't <|endoftext|> \x1c\x85 ok" * 9, "\n" * 60 + "日本語 " * 60]
    texts += ["".join(rng.choice("ab 1é'\n s") for _ in range(rng.randint(1, 200))) for _ in range(40)]
    library = byte_bpe._encoding(ranks)
    encoded = byte_bpe.encode(rows(spark, texts), ranks, chunk=40, overlap=15)
    got = {r.doc_id: r for r in byte_bpe.decode(encoded, ranks).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert list(got[i].token_ids) == library.encode_ordinary(text or "")
        assert bytes(got[i].data).decode() == (text or "")


def test_repetition_counts_and_verdicts(spark):
    clean = " ".join(f"w{k}" for k in range(80))
    texts = [None, "short", clean, "a b c " * 40, "\n".join([clean] * 2), clean + " # |"]
    got = {r.doc_id: r for r in repetition_rules.repetition_rules(rows(spark, texts)).collect()}
    assert [got[i].kept for i in range(6)] == [False, False, True, False, False, True]
    assert (got[3].n_repeat_words, got[4].n_dup_lines, got[5].n_symbols, got[2].word_chars) == (120, 1, 2, 230)


def test_repetition_counts_equal_plain_loops(spark):
    rng = random.Random(6)
    line = lambda: " ".join(rng.choice(("a", "bé", "c#", "<d>", "e")) for _ in range(rng.randint(0, 9)))
    texts = [None, "", " \n\t", *("\n".join(line() for _ in range(rng.randint(1, 12))) for _ in range(40)), "x " * 100_000]
    texts += texts[3:5]
    got = {r.doc_id: r for r in repetition_rules.repetition_rules(rows(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t")]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
        )
        assert got[i].base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    assert repetition_rules.repetition_rules(rows(spark, [])).count() == 0


def test_pseudonyms_keep_format_and_link_values(spark):
    # Personal data made up for the test; the card number is a published test number.
    texts = ["Pay 4111 1111 1111 1111 or 4111111111111112.", "4111111111111111 jo.b@mail.example on 2024-02-29", None, "", "+1 (212) 555-0188, 10.1.2.3"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(rows(spark, texts), KEY).collect()}
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[0].text)[0].replace(" ", "")
    assert card in got[1].text and card != "4111111111111111" and "4111111111111112" in got[0].text
    assert pseudonyms._luhn_digit(card[:-1]) == card[-1]
    assert re.fullmatch(r"\d{16} [a-z]{2}\.[a-z]@mail\.example on \d{4}-\d\d-\d\d", got[1].text)
    assert [got[i].replaced for i in range(5)] == [1, 3, 0, 0, 2] and got[2].text is None


@pytest.mark.parametrize(
    ("text", "count"),
    [  # published example IBANs; the words around them are made up for the test
        ("{ES91 2100 0418 4502 0005 1332} BIC CAIXESBB", 1),
        ("{BE68539007547034} 2024 EUR", 1),
        ("{AT61 1904 3002 3457 3201} {DE89 3704 0044 0532 0130 00} SEPA", 2),
        ("NR12 3456 7890 {SE45 5000 0000 0583 9825 7466} OK", 1),
        ("ES91 2100 0418 4502 0005 1333 BIC", 0),
    ],
)
def test_words_after_an_iban_do_not_hide_it(text, count):
    parts = re.split(r"[{}]", text)  # every second one is an IBAN
    new, replaced = pseudonyms.replace_personal_data("".join(parts), KEY)
    assert replaced == count == len(parts) // 2
    for number, part in enumerate(parts):
        own, new = new[: len(part)], new[len(part) :]
        assert (own != part and own[:2] == part[:2] and pseudonyms._is_iban(own.replace(" ", ""))) if number % 2 else own == part


def test_credentials_of_letters_only_are_replaced():
    text = "The password: correcthorsebatterystaple"  # made up for the test
    new, replaced = pseudonyms.replace_personal_data(text, KEY)
    assert replaced == 1 and re.fullmatch("The password: [a-z]{25}", new) and new != text
    assert pseudonyms.replace_personal_data(f"{text} 1", KEY) == (f"{new} 1", 1)


@pytest.mark.parametrize(
    ("text", "pattern"),
    [  # personal data made up for the test, in braces
        ("an {иван.петров}@mail.example", r"[\u0430-\u04FF]{4}\.[\u0430-\u04FF]{6}"),
        ("an {Zoë.Ünal}@mail.example", r"[A-Z][a-z][^\x00-\x7F]\.[^\x00-\x7F][a-z]{3}"),
        ("password: {hunter2hunter2}", r"[a-z]{6}\d[a-z]{6}\d"),
        ("пароль password={Секрет12}", r"\w{6}\d\d"),
        ("call {0170-1234567}.", r"\d{4}-\d{7}"),
        ("from {2001:db8:85a3::8a2e:370:7334} on", r"[0-9a-f:]+"),
        ("key AKIA{IOSFODNN7EXAMPLE} here", r"[A-Z]{8}\d[A-Z]{7}"),
        ("at 12:30:45, std::map a::b, password: optional, 1.2.3", None),
    ],
)
def test_no_value_stays_in_clear(text, pattern):
    before, value, after = re.split(r"[{}]", text) if pattern else (text, "", "")
    new, replaced = pseudonyms.replace_personal_data(before + value + after, KEY)
    own = new[len(before) : len(new) - len(after)]
    assert new == before + own + after and replaced == bool(pattern)
    assert own == value if pattern is None else own != value and re.fullmatch(pattern, own)


def test_letters_of_one_script_are_permuted_one_to_one():
    found = {pseudonyms._characters(chr(n), KEY, "test") for n in range(0x430, 0x450)} | {pseudonyms._characters(c, KEY, "test") for c in "éüxyz"}
    assert len(found) == 37


@pytest.mark.parametrize("size", [2, 10, 1000, 12345])
def test_permutations_are_one_to_one(size):
    assert sorted(pseudonyms.permuted(i, size, KEY, "test") for i in range(size)) == list(range(size))


def test_main_text_of_pages(spark):
    article = "<h1>Title</h1><p>A <a href=x>linked</a> word&nbsp;&amp; more.<p>Yes.<br>No."
    around = "<nav><a href=a>A</a></nav>{}<div class='cookie-notice'>We use cookies on this site.</div><aside>More</aside><script>'<p>'</script>"
    comments = "<section id=comments><article><p>Nice one, I liked it a lot.</p></article></section><form>Name</form>"
    pages = [(1, "u", around.format(f"<article>{article}{comments}</article>")), (2, None, None), (3, "v", ""), (4, "w", "<article>1 < 2 <b")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(frame).collect()}
    assert got == {1: "Title A linked word & more. Yes. No.", 2: "", 3: "", 4: "1 < 2"}


ARTICLE = "<h1>Title</h1><p>" + "Words of the article itself. " * 9 + "</p>"
MENU = "<nav><a href=a>Home</a></nav>"
COMMENTS = "<section class=comments-area><article><p>" + "I liked it a lot. " * 90 + "</p></article></section>"


@pytest.mark.parametrize(
    "page",
    [
        f"<form id='aspnetForm'>{MENU}<article>{ARTICLE}</article>{COMMENTS}</form>",
        f"<form id='aspnetForm'>{MENU}<div id=content>{ARTICLE}</div>{COMMENTS}</form>",
        f"<div class='content-sidebar-wrap'><main>{ARTICLE}</main><aside>More to read</aside></div>{COMMENTS}",
        f"<div class='content-sidebar-wrap'><article>{ARTICLE}</article><div class=sidebar><article>Teaser</article></div></div>{COMMENTS}",
        f"<article>{ARTICLE}</article><div class='left-sidebar'><article>{'Some other story. ' * 90}</article></div>",
    ],
)
def test_wrappers_named_after_furniture_keep_the_article(page):
    tree = main_text.train_tree(main_text.labelled_blocks())
    assert main_text.main_text(page, tree) == "Title " + " ".join(["Words of the article itself."] * 9)


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><article>{}</article>",
        "<html><head><title>T</title><link href=x><article>{}</article>",
        "<article><svg width='9' />{}</article><svg><text>Drawn</text></svg>",
        "<article><svg><title/><path d=''/><text>Drawn</text>{}</article>",
        "<div><button>Menu</div><article>{}<button><div>Share</div> it</button></article>",
        "<article>{}<object><div>Get <object>a</object></div> player</object><svg><foreignObject><p>Drawn</p></foreignObject></svg></article>",
    ],
)
def test_unclosed_hidden_elements_keep_the_article(page):
    tree = main_text.train_tree(main_text.labelled_blocks())
    assert main_text.main_text(page.format(ARTICLE), tree) == "Title " + " ".join(["Words of the article itself."] * 9)


def invented_page(rng):
    """A page made up for the test that marks no article by tag or name, and the words of its article."""
    words = lambda low, high: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(low, high)))
    link = lambda text: f"<a href=/x>{text}</a>"
    article = []

    def own(low, high):
        article.append(words(low, high))
        return article[-1]

    body = f"<h1>{own(2, 9)}</h1>"
    for _ in range(rng.randint(1, 9)):
        kind = rng.randrange(6)
        if kind == 0:
            body += f"<h2>{own(1, 6)}</h2><p>{own(15, 90)}</p>"
        elif kind == 1:
            body += f"<p>{own(8, 40)} {link(own(1, 5))} {own(3, 20)}</p>"
        elif kind == 2:
            body += "<ul>" + "".join(f"<li>{own(4, 14)}</li>" for _ in range(3)) + "</ul>"
        else:
            body += f"<p>{own(10, 90)}</p>"
    menu = "".join(f"<li>{link(words(1, 2))}</li>" for _ in range(rng.randint(3, 9)))
    teasers = "".join(f"<div>{link(words(4, 10))}</div>" for _ in range(rng.randint(0, 5)))
    foot = f"<div>{words(2, 5)}</div><div>{link(words(1, 2))} {link(words(1, 2))}</div>"
    return f"<body><div><ul>{menu}</ul></div><div>{body}</div>{teasers}{foot}</body>", " ".join(article).split()


def test_articles_are_found_by_words_and_links_alone():
    tree, rng = main_text.train_tree(main_text.labelled_blocks()), random.Random(77)
    right = found = wanted = 0
    for _ in range(300):
        page, article = invented_page(rng)
        got = main_text.main_text(page, tree).split()
        right, found, wanted = right + (Counter(got) & Counter(article)).total(), found + len(got), wanted + len(article)
    assert right >= 0.97 * wanted and right >= 0.97 * found


def test_linked_parts_of_an_article_stay():
    link = lambda text: f"<a href=/x>{text}</a>"
    own = [link("A headline that links to itself"), "Some prose that goes on for a while.", link("A paragraph that is one link from end to end"), "Sources"]
    own += [link(f"The {n} source of this article") for n in ("first", "second", "third")]
    page = f"<article><h1>{own[0]}</h1>{''.join(f'<p>{p}</p>' for p in own[1:])}<p>{link('Tag')}</p><p>{link('Share')}</p></article>"
    tree = main_text.train_tree(main_text.labelled_blocks())
    assert main_text.main_text(page, tree) == re.sub("<[^>]*>", "", " ".join(own))
    short = "<nav><a>Home</a></nav><div><h1>Closed</h1><p>We are closed on Monday for a day of works.</p></div>"
    assert main_text.main_text(short, tree) == "Closed We are closed on Monday for a day of works."


def test_revisits_name_the_largest_equal_page(spark, scratch):
    rng = random.Random(9)
    bodies = ["a" * 1000, "a" * 999, "é" * 500, "é" * 499, "", None, "b" * 70_000]
    pages = [(i, "u", rng.choice(bodies), "x", 1) for i in range(60)] + [(None, "u", "solo" * 400, "x", 1)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, digest string, n int")
    got = {r.record_id: r for r in warc.read_archives(warc.write_archives(frame, f"{scratch}/archives"), 500).collect()}
    last = {html: i for i, _, html, *_ in pages if i is not None}
    assert len(got) == 61 and got["<urn:page:>"].record_type == "response"
    for i, _, html, *_ in pages[:60]:
        data, record = (html or "").encode(), got[f"<urn:page:{i}>"]
        revisit = len(data) >= 1000 and last[html] != i
        assert (record.record_type, record.refers_to) == (("revisit", f"<urn:page:{last[html]}>") if revisit else ("response", None))
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert warc.read_archives(warc.write_archives(frame.limit(0), f"{scratch}/none")).count() == 0


def test_archives_round_trip_in_ranges_of_any_size(spark, scratch):
    pages = [(1, "u", "a" * 2000), (2, None, "a" * 2000), (3, "v", "é" * 700), (4, "w", "tiny"), (5, "w", "tiny"), (6, None, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(frame, f"{scratch}/archives")
    for split in (13, 200, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(files, split).collect()}
        assert len(got) == 6 and got["<urn:page:1>"].refers_to == "<urn:page:2>" and got["<urn:page:1>"].payload is None
        for page, _, html in pages:
            record, data = got[f"<urn:page:{page}>"], (html or "").encode()
            assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
            assert page == 1 or bytes(record.payload) == data


def test_quality_model_on_documents_it_has_not_seen(spark):
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/labels.parquet")
    model = quality_model.fit_grades(documents, quality_model.label_grades(labels.where("doc_id % 5 <> 0")))
    unseen = quality_model.label_grades(labels.where("doc_id % 5 = 0")).join(quality_model.predict_grades(documents, model), "doc_id")
    right = unseen.where("(grade = 2) = (top_chance >= 0.5)").count()
    assert right >= 0.97 * unseen.count()


def test_quality_model_reads_nulls(spark):
    texts = rows(spark, ["good words here"] * 40 + ["bad ### words"] * 40 + [None, ""])
    grades = spark.createDataFrame([(i, int(i < 40)) for i in range(80)] + [(None, 1), (80, None)], "doc_id long, grade int")
    got = {r.doc_id: r.expected_grade for r in quality_model.predict_grades(texts, quality_model.fit_grades(texts, grades)).collect()}
    assert len(got) == 82 and got[0] > 0.6 > 0.4 > got[40]
    assert (quality_model.fit_grades(texts, grades.limit(0))).grades == (0,)
