"""Quality rules, URL filter, personal data and byte-level BPE against plain Python versions."""

import hashlib
import re
from collections import Counter

import tiktoken

from cobbler.llm import byte_bpe, private_data, quality_rules, url_filter


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_python(make_docs, odd_rows):
    rows = odd_rows + [(300, "a b c d e f a b c d e\na b c d e", "en", "s"), (301, "x x x x x x x", "en", "s"), (302, "#1 | <b>\n#1 | <b>\n\n", "en", "s")]
    judged = quality_rules.judge(make_docs(rows)).collect()
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged)
    assert found == Counter((r[0], *plain_measures(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in judged)


def test_good_texts_stay_and_junk_goes(make_docs, odd_rows):
    good = odd_rows[0][1]
    docs = make_docs([(1, good, "en", "s"), (2, good.replace(" ", "$$$ "), "en", "s"), (3, "!! ".join(good.upper().split()), "en", "s"), (4, None, "en", "s")])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_longest_listed_entry_decides(spark):
    urls = ["http://a.com/x", "HTTP://WWW.Example.COM/en/1?q", "https://b.example.com/en/", "http://example.com/en", "http://notexample.com/en/2",
            "https://x.net/es/9#top", "http://com", "ftp://com/", None, "", "no scheme", "http://x.org/net/es/", "http://a.com/x"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, host string")
    entries = spark.createDataFrame(url_filter.SITE_LIST, "entry string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, entries).collect()}
    none = ("", "", None, "allow")
    assert got == {0: ("a.com", "/x", "com/", "allow"), 1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
                   2: ("b.example.com", "/en/", "example.com/en/", "block"), 3: ("example.com", "/en", "com/", "allow"),
                   4: ("notexample.com", "/en/2", "com/", "allow"), 5: ("x.net", "/es/9", "net/es/", "block"), 6: ("com", "", None, "allow"),
                   7: ("com", "/", "com/", "allow"), 8: none, 9: none, 10: none, 11: ("x.org", "/net/es/", None, "allow"), 12: ("a.com", "/x", "com/", "allow")}
    assert url_filter.judge_urls(pages.limit(0), entries).count() == 0


def test_listed_pages_and_hosts_match(spark):
    urls = ["http://x.com/page.html?q", "http://www.x.com/page.html", "http://x.com/page.html/more", "http://x.com/other", "http://y.org", "http://a.y.org/b/c", "http://z.org/", "http://notx.com/page.html"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    entries = spark.createDataFrame([("x.com/page.html", "block"), ("y.org", "block"), ("a.y.org/b/", "allow")], "entry string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, entries).collect()}
    page, host, none = ("x.com/page.html", "block"), ("y.org", "block"), (None, "allow")
    assert got == {0: page, 1: page, 2: none, 3: none, 4: host, 5: ("a.y.org/b/", "allow"), 6: none, 7: none}


def test_personal_data_is_found_and_redacted(make_docs, no_docs, odd_docs):
    # Addresses and numbers are made up for the test.
    text = "mail a_x@b.co_y@z.org or 10.0.0.256, 10.1.2.3; card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (555) 010-9999."
    docs = make_docs([(1, text, "en", "s"), (2, None, None, None), (3, "@" * 50_000 + "1" * 50_000, "en", "s")])
    model = private_data.fit(docs)
    found = {r.doc_id: r for r in private_data.find(docs, model).collect()}
    exact = [(m, k) for k, m in (("email", "a_x@b.co"), ("email", "_y@z.org"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"))]
    listed = ",".join(f"{k}:{text.index(m)}:{text.index(m) + len(m)}" for m, k in sorted(exact, key=lambda x: text.index(x[0])))
    assert found[1].base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(listed.split(",")) <= set(found[1].spans.split(","))
    assert found[2].spans == "" and found[3].n_email == found[3].n_card == 0
    redacted = {r.doc_id: r.text for r in private_data.redact(docs, model).collect()}
    assert redacted[2] is None and "4111 1111 1111 1111" not in redacted[1] and "[card]" in redacted[1]
    assert private_data.find(no_docs, private_data.fit(no_docs)).count() == 0
    assert private_data.find(odd_docs, private_data.fit(odd_docs)).count() == odd_docs.count()


def test_ids_equal_tiktoken_and_decode_to_the_text(make_docs, no_docs, odd_rows):
    ranks = byte_bpe.read_ranks()
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, r[1], "en", "s") for i, r in enumerate(odd_rows)] + [(900, "ab" * 20_000 + "aaaa" * 999, "en", "s"), (901, "<|endoftext|> a  \n b", "en", "s")]
    encoded = byte_bpe.encode_texts(make_docs(rows), ranks).cache()
    texts = {r[0]: r[1] or "" for r in rows}
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: expected.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode_ids(encoded, ranks).collect()} == texts
    assert byte_bpe.round_trip(no_docs, ranks).count() == 0
