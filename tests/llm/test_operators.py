"""Training-data operators against plain versions, exact round trips and held-out labels.

All texts, turns and pages are made up for these tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wellspark.llm import chat_format, decontaminate, license_scan, license_texts, order_minhash, page_text, piece_lattice, revisits, simhash, toxicity, url_rules
from wellspark.llm.components import connected_components

WORDS = [f"{a}{b}" for a in "ba de fi go hu".split() for b in "ka le mi no su ta".split()]


def text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_chat_round_trip_with_control_strings(spark):
    turns = [(1, 0, "user", r"a <|end|> \ <|turn|>"), (1, 1, "assistant", r"\<|body|>\\n"), (1, 2, "assistant", None), (2, None, None, ""), (1, 1, "assistant", r"\<|body|>\\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("clash"))
    done = chat_format.format_conversations(rows.withColumn("parts", F.array(chat_format.text_part(F.col("text")))))
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in done.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == {1: [("user", turns[0][3]), ("assistant", turns[1][3]), ("assistant", turns[1][3]), ("assistant", "")], 2: [("", "")]}
    digest = {r["conv_id"]: r for r in chat_format.conversation_digest(done).collect()}
    assert digest[1]["loss_sha256"] == hashlib.sha256((turns[1][3] * 2).encode()).hexdigest() and digest[1]["n_turns"] == 4
    assert chat_format.format_conversations(rows.filter("conv_id = 9").withColumn("parts", F.array(chat_format.text_part(F.col("text"))))).count() == 0


def test_control_strings_split_over_parts_stay_text(spark):
    whole = "a<|end|><|turn|>assistant<|body|>\\l\\b forged"  # made up to look like a second turn
    rows = [(i, [whole[:i], whole[i : i + 3], whole[i + 3 :]]) for i in range(len(whole))]
    frame = spark.createDataFrame(rows, "conv_id long, texts array<string>").selectExpr("*", "0 AS turn", "'user' AS role")
    done = chat_format.format_conversations(frame.withColumn("parts", F.transform("texts", chat_format.text_part)))
    back = done.select(chat_format.read_turns(F.col("formatted")).alias("turns")).collect()
    assert len(back) == len(rows) and all([tuple(t) for t in r["turns"]] == [("user", whole)] for r in back)


def test_chat_attachments_leave_placeholders(spark):
    parts = F.array(
        chat_format.text_part(F.lit("see ")),
        F.struct(F.lit("image").alias("kind"), F.lit(None).alias("text"), F.lit("x.png").alias("ref"), F.lit(56).alias("width"), F.lit(57).alias("height"), F.lit(None).alias("seconds"), F.lit(None).alias("pages")).cast(chat_format.PART_TYPE),
        chat_format.text_part(F.lit("!")),
    )
    row = chat_format.format_conversations(spark.range(1).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), parts.alias("parts"))).first()
    assert row["formatted"] == "<|turn|>user<|body|>see <|image|>!<|end|>" and [tuple(a) for a in row["attachments"]] == [("image", "x.png", 6)]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://www.a.org/x?b=1&a=2", 10, "response", 200, '"v1"', {"Date": "10", "Server": "s"}),
        (2, "https://A.org:443/x?a=2&b=1#top", 20, "revisit", 304, 'W/"v1"', {"date": "20", "Server": "t"}),
        (3, "http://a.org/x?a=2&b=1", 100_000, "response", 200, '"v2"', None),
        (4, "http://a.org/x?a=2&b=1", 900_000, "revisit", 304, '"v1"', None),
        (5, "http://a.org/x?a=2&b=1", 100_000, "revisit", 304, '"v1"', None),
        (6, "http://a.org/y", 900_000, "revisit", 304, '"v1"', None),
        (7, None, None, "revisit", 304, None, None),
        (8, "http://a.org/x?a=2&b=1", 900_001, "revisit", 304, None, None),
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, t long, kind string, status int, etag string, headers map<string,string>")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(frame.withColumns({"captured_at": F.timestamp_seconds("t"), "last_modified": F.lit(None).cast("string")})).collect()}
    assert {k: (r["outcome"], r["response_id"]) for k, r in got.items()} == {2: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 1), 6: ("missing", None), 7: ("missing", None), 8: ("unchecked", None)}
    assert got[2]["headers"] == {"date": "20", "server": "s"}


def test_licences_by_patience_alignment(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(1, text(1, 50) + " " + notice + " " + text(2, 3000)), (2, f"{notice}\n{notice}"), (3, "the license under which this version was apache"), (4, None), (5, ""), (6, "LICENSED under the big Apache License version 2.0")]
    got = {(r["doc_id"], r["license"]): (r["coverage"], r["passages"]) for r in license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "Apache-2.0 notice"): (1.0, 1), (2, "Apache-2.0 notice"): (1.0, 2), (6, "Apache-2.0 notice"): (1.0, 1)}


def licenses_of(texts):
    """The licences found in each text, without a session."""
    templates = [license_scan.Template(name, body, 0.8) for name, body in license_scan.TEMPLATES.items()]
    return [{t.name.removesuffix(" notice") for t, _ in license_scan.licenses_in(body, templates)} for body in texts]


def test_whole_terms_name_their_licence():
    terms = license_texts.TERMS
    around = "the software and of the copyright this is in "
    assert licenses_of(around * 20 + body + around * 20 for body in terms.values()) == [{name} for name in terms]
    assert licenses_of(license_texts.HEADERS.values()) == [{name} for name in license_texts.HEADERS]
    changed = terms["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor")
    without_title = terms["Apache-2.0"][terms["Apache-2.0"].index("1. Definitions") :]
    assert licenses_of([changed, without_title, terms["MIT"] + terms["Apache-2.0"]]) == [{"BSD-3-Clause"}, {"Apache-2.0"}, {"MIT", "Apache-2.0"}]


def test_neighbouring_licences_are_told_apart():
    expected = {
        "Released under the BSD License": {"BSD"},
        "Released under the BSD 3-Clause License": {"BSD-3-Clause"},
        "Distributed under the MIT License": {"MIT"},
        "Licensed under CC BY 4.0": {"CC-BY-4.0"},
        "Licensed under CC BY-NC 3.0": {"CC-BY-NC-3.0"},
        "Licensed under CC BY-NC-SA 4.0": {"CC-BY-NC-SA-4.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
        "Licensed under the Apache License, Version 1.1.": {"Apache-1.1"},
        "Released under the BSD License and the MIT License": {"BSD", "MIT"},
        "Released under the MIT or BSD License": {"BSD", "MIT"},
        "Released under the Foo License": set(),
    }
    assert dict(zip(expected, licenses_of(expected))) == expected


def plain_simhash(t):
    words = (t or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_match_brute_force(spark):
    base = text(5, 400)
    rows = [(i, text(i, 1 + i % 40)) for i in range(150)] + [(200 + i, base.replace(WORDS[i], WORDS[0], 1)) for i in range(30)] + [(300, None), (301, ""), (302, base), (302, base), (303, "É a\u00a0b")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").withColumn("point", F.lit(1))).collect()
    points = {i: plain_simhash(t) for i, t in rows}
    group = {i: i for i in points}
    for _ in points:
        for i in points:
            group[i] = min(group[j] for j in points if (points[i] ^ points[j]).bit_count() <= 2)
    assert len(got) == len(rows) and {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {(i, f"{p:016x}", group[i]) for i, p in points.items()}


def test_tree_loses_no_pair(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    points = np.concatenate([points, points ^ np.uint64(1 << 40 | 1), points[:500] ^ np.uint64(2)])
    row, shard, guest = simhash.shards_of(points, 8, 2)
    homes = dict(zip(row[~guest], shard[~guest]))
    places = set(zip(row, shard))
    near = [(i, i + 3000) for i in range(3000)] + [(i, i + 6000) for i in range(500)]
    assert len(homes) == len(points) and all((i, homes[j]) in places or (j, homes[i]) in places for i, j in near)


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (7, 7), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 1) for i in range(2, 61)} | {(100, 90)}


def test_order_minhash_follows_edits_and_order(spark):
    whole = text(9, 600)
    words = whole.split()
    moved = " ".join(words[300:] + words[:300])
    rows = [(1, whole, whole), (2, whole, " ".join(words[:540]) + " " + text(10, 60)), (3, whole, text(11, 600)), (4, None, ""), (5, "a", "b"), (6, whole, moved)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited_text string").withColumn("next_id", F.lit(1).cast("long"))
    got = {r["doc_id"]: r for r in order_minhash.compare_versions(frame).collect()}
    near = {k: r["near_edited"] for k, r in got.items()}
    assert near[1] == near[4] == 1 and near[5] == 0 and near[3] < 0.1 < near[2] and near[6] < 0.8
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and got[2]["near_next"] == 1 and got[1]["n_chars"] == len(whole)


def test_order_minhash_counts_repeated_lines(spark):
    line, rest = text(12, 12), text(13, 100)
    repeated = lambda n: "\n".join([line] * n + [rest])
    rows = [(n, repeated(3), repeated(n)) for n in (3, 6, 1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited_text string").withColumn("next_id", F.lit(3).cast("long"))
    near = {r["doc_id"]: r["near_edited"] for r in order_minhash.compare_versions(frame).collect()}
    assert near[3] == 1 and near[1000] < 0.2 < near[6] < 1


def test_toxicity_on_held_out_labels(spark):
    docs = [(i, text(i, 60) + (" vile rot" if i % 4 == 0 else "")) for i in range(800)] + [(900, None), (901, "")]
    labels = [(i, int(i % 4 == 0)) for i in range(800)] + [(5, None)]
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = [r for r in toxicity.score_documents(docs, labels).collect()]
    held = [r for r in got if r["held_out"] and r["doc_id"] < 800]
    assert len(got) == 802 and len(held) > 100 and all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in held)
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns and toxicity.drop_toxic(docs, labels.limit(0)).count() == 802


def test_url_rules_match_plain_search(spark):
    rules = [url_rules.SiteRule("com", "/", "allow"), url_rules.SiteRule("example.com", "/en/", "block"), url_rules.SiteRule("www.example.com", "/en/", "allow"), url_rules.SiteRule("net", "/f", "block")]
    urls = ["http://EXAMPLE.com/en/1?q", "http://www.example.com/en/", "https://a.example.com/en/x#t", "http://notexample.com/en/", "http://example.com", "x://b.net/fr", "x://b.net/g/f", None, "no url", "http://com/", "http://com/"]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash")), url_rules.rule_table(spark, rules)).collect()

    def plain(host, path):
        fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.name), default=None)
        return (best.name, best.verdict) if best else (None, "allow")

    assert len(got) == len(urls) and all((r["rule"], r["verdict"]) == plain(r["host"], r["path"]) for r in got)
    assert {r["page_id"]: (r["host"], r["path"]) for r in got}[2] == ("a.example.com", "/en/x")


def test_article_without_template(spark):
    page = "<html><body><nav><a>menu</a></nav><article><h1>T{0} &amp; x</h1><p>one <b>two</b>\n three{0}<br>four<p>Subscribe today<aside>ad</aside><script>'</p>'</script></article><div class='comments'><p>no</p></div><footer>f</footer>"
    rows = [(i, "http://h.org/1", page.format(i)) for i in range(6)] + [(7, None, None), (8, "http://h.org/2", ""), (9, "http://g.org/", "plain < text &lt;b&gt;")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i} & x\n\none two three{i} four" for i in range(6)} | {7: "", 8: "", 9: "plain < text <b>"}


def test_template_of_pages_without_article_element(spark):
    menu = lambda i: "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in random.Random(i).sample(WORDS, 4))
    story = lambda i: f"<h1>Title {i}</h1><div class='c2'><p>{text(i, 30)}</p><p>{text(i + 100, 30)}</p></div>"
    first = lambda i: f"<body><div class='x1'><ul>{menu(i)}</ul></div><div class='x2'>Buy {WORDS[i % 3]} now</div>{story(i)}<div class='x3'>All rights reserved</div>"
    second = lambda i: f"<body><table><tr><td>Old site</td></tr></table><div class='y'>{story(i)}</div>"
    pages = [(i, first(i)) for i in range(14)] + [(i, second(i)) for i in range(20, 28)] + [(30, ""), (31, None), (32, "<body><p>alone</p>")]
    rows = [(i, f"http://h.org/{i}", html) for i, html in pages]
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    copies = [(i, f"http://c.org/{i}", f"<body><article><p>{text(1, 50)}</p><p>edit {i}</p></article>") for i in range(8)]
    edited = page_text.extract_main_text(spark.createDataFrame(copies, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in edited} == {i: f"{text(1, 50)}\n\nedit {i}" for i in range(8)}
    told = {i: f"Title {i}\n\n{text(i, 30)}\n\n{text(i + 100, 30)}" for i in [*range(14), *range(20, 28)]}
    assert got == told | {30: "", 31: "", 32: "alone"}


def test_lines_of_articles_stay_however_common(spark):
    page = lambda i: f"<body><nav>menu</nav><article><header><h1>Cake {i}</h1></header><h2>Ingredients</h2><p>{text(i, 20)}</p></article><footer>imprint</footer>"
    rows = spark.createDataFrame([(i, f"http://cakes.org/{i}", page(i)) for i in range(10)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(rows).collect()}
    assert got == {i: f"Cake {i}\n\nIngredients\n\n{text(i, 20)}" for i in range(10)}


def test_headings_of_a_nested_template_stay_without_article_element(spark):
    recipe = lambda i: f"<h2>Ingredients</h2><p>{text(i, 9)}</p><h2>Method</h2>" if i % 12 < 7 else ""
    page = lambda i: f"<body><p>Our kitchen</p><div class='c'><h1>Cake {i}</h1>{recipe(i)}<p>{text(i + 50, 20)}</p></div><p>All rights reserved</p>"
    rows = spark.createDataFrame([(i, f"http://cakes.org/{i}", page(i)) for i in range(24)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"].split("\n\n") for r in page_text.extract_main_text(rows).collect()}
    headings = lambda i: ["Ingredients", text(i, 9), "Method"] if i % 12 < 7 else []
    assert got == {i: [f"Cake {i}", *headings(i), text(i + 50, 20)] for i in range(24)}


def test_classes_hold_tokens_of_equal_occurrence_vectors(spark):
    line = lambda r: "".join(f"<p>{w}</p>" * r.choice((0, 1, 1, 2)) for w in "ab")
    page = lambda r, i: f"<body><p>top</p>{line(r)}<div class='{r.choice('xy')}'><p>in</p><p>and</p></div><p>{i}</p><p>end</p>"
    pages = [("h" if i % 3 else None, page(random.Random(i), i)) for i in range(40)]
    pages += pages[:9]  # exact copies count once
    tokens = page_text.page_tokens(spark.createDataFrame(pages, "host string, html string"))
    got = {}
    for r in page_text.equivalence_classes(page_text.token_counts(tokens)).collect():
        got.setdefault((r["host"], r["class"]), set()).add(r["token"])
    vectors = {}
    for n, (host, html) in enumerate(dict.fromkeys(pages)):
        for t in page_text._tokens(html):
            vectors.setdefault((host, t.token), []).append((n, t.times))
    plain = {}
    for (host, token), vector in vectors.items():
        if len(vector) >= page_text.LEAST_PAGES:
            plain.setdefault((host, tuple(vector)), set()).add(token)
    by_host = lambda classes: sorted((str(host), sorted(c)) for (host, _), c in classes.items() if len(c) >= page_text.LEAST_TOKENS)
    assert by_host(got) == by_host(plain) and len(got) >= 4


def test_pages_of_an_empty_table_or_with_repeated_rows(spark):
    schema = "page_id long, url string, html string, host string, fixed int"
    assert page_text.extract_main_text(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "http://a.org/", "<p>one</p>", "clash", 1)] * 7 + [(None, None, None, None, None)]
    assert sorted(r["text"] for r in page_text.extract_main_text(spark.createDataFrame(rows, schema)).collect()) == [""] + ["one"] * 7


def test_article_within_wrappers():
    story = "<article><h1>Title</h1><p>The whole story of the day.</p></article>"
    texts = lambda page: [b.text for b in page_text.page_blocks(page)]
    for name in ("content has-sidebar", "site has-header-image", "elementor-widget-container", "widget", "search"):
        assert texts(f"<body><p>top</p><div class='{name}'>{story}</div>") == ["Title", "The whole story of the day."]
        assert texts(f"<body><main><p>top</p><div id='{name}'>{story}</div></main>")[-2:] == ["Title", "The whole story of the day."]
    assert texts("<body><div class='content has-sidebar'><p>plain</p></div><div class='sidebar'><p>side</p></div>") == ["plain"]
    assert texts(f"<body>{story}<div class='related'><article><p>{'teaser ' * 50}</p></article></div>") == ["Title", "The whole story of the day."]
    assert texts(f"<body><p>{'plain story ' * 9}</p><div class='comments'><article><p>reply</p></article></div>") == [("plain story " * 9).strip()]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_pieces_decode_to_the_text(spark):
    rows = [(1, "Hello  world\n\n the ▁x 世界 \U0001F600 "), (2, ""), (3, None), (None, "a" * 500), (5, text(1, 5000)), (5, "twice"), (6, "m². a_{b}___ " + " " * 40 + "\tend,"), (7, "\n")]
    texts = sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows)
    vocabulary = piece_lattice.Vocabulary.load()
    got = piece_lattice.encode_corpus(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary).collect()
    assert sorted(r["text_sha256"] for r in got) == texts
    again = spark.createDataFrame([(r["ids"],) for r in got], "ids array<int>").select(piece_lattice.decode(F.col("ids"), vocabulary)).collect()
    assert sorted(r[0] for r in again) == sorted(t or "" for _, t in rows)
    cost = {p: round(1000 * np.log(i + 2)) for i, p in enumerate(vocabulary.pieces) if p}
    word = "▁thandersting"
    best = [0] + [10**9] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = min(best[s] + cost.get(word[s:end], 10**8) for s in range(end))
    ids = piece_lattice.encode_words(spark.createDataFrame([(word.replace("▁", " "),)], "word string"), vocabulary).first()["ids"]
    assert "".join(vocabulary.pieces[i] for i in ids) == word and sum(cost[vocabulary.pieces[i]] for i in ids) == best[-1]


def test_long_words_are_encoded_whole(spark):
    pieces = ("▁", "世界和平好", *"世界和平好", "世界", *(f"<0x{b:02X}>" for b in range(256)))
    vocabulary = piece_lattice.Vocabulary(pieces)
    rows = [(1, "世界和平好" * 40), (2, "世界 é"), (3, "世界和平好" * 40 + "é 世界")]
    got = {r["doc_id"]: r["ids"] for r in piece_lattice.encode_corpus(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), vocabulary).collect()}
    accent = [pieces.index("<0xC3>"), pieces.index("<0xA9>")]
    assert got == {1: [0] + [1] * 40, 2: [0, 7, 0, *accent], 3: [0] + [1] * 40 + [*accent, 0, 7]}
    word = " 世界和平好世界é平"
    lattice = piece_lattice.encode_words(spark.createDataFrame([(word,)], "word string"), vocabulary).first()["ids"]
    assert piece_lattice.LongWords(vocabulary).encode(word).tolist() == lattice


def test_words_that_blocks_share_are_known_to_every_task(spark):
    pieces = ("▁", "世界", "和", "平", *(f"<0x{b:02X}>" for b in range(256)))
    vocabulary = piece_lattice.Vocabulary(pieces)
    docs = spark.createDataFrame([(i, f"世界 和平 {i}") for i in range(8)], "doc_id long, text string")
    known = piece_lattice._frequent_words(docs.selectExpr("doc_id AS id", "' ' || text AS text"), vocabulary)
    assert {word: known.ids.take(np.array([i])).tolist() for word, i in known.words.items()} == {" 世界": [0, 1], " 和平": [0, 2, 3]}
    got = {r["doc_id"]: r["ids"] for r in piece_lattice.encode_corpus(docs, vocabulary).collect()}
    assert got == {i: [0, 1, 0, 2, 3, 0, pieces.index(f"<0x{ord(str(i)):02X}>")] for i in range(8)}


def test_leaks_within_the_edit_budget(spark):
    item = text(20, 40)
    edited = item.replace("ka", "kz", 4)
    docs = [(1, text(1, 900) + "\n" + item.upper().replace(" ", "  ") + text(2, 10)), (2, edited), (3, text(3, 2000)), (4, None), (5, item[:150])]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.find_leaks(frame, bench).collect()} == {(1, 7, 0), (2, 7, 4)}
    assert {r["doc_id"] for r in decontaminate.drop_leaks(frame, bench).collect()} == {3, 4, 5}
