"""Page layout, url verdicts and sampled segmentations on hand-made input."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from meshwork.llm import components, hosts, html_text, segmentation


@pytest.mark.parametrize(("html", "text"), [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<title>t</title><p>One<p>Two  <i>it</i>,<br>line", "One\n\nTwo it,\nline"),
    ("a<ul><li>x<li>y<ol start=3><li>p<li>q</ol></ul>b", "a\n\n- x\n- y\n  3. p\n  4. q\n\nb"),
    ("<table><tr><th>Name<th>Age<tr><td>Barbara<td>5</table>end", "Name     Age\nBarbara  5\n\nend"),
    ("<div hidden>no<p>no</div><b style='display: none'>no</b><script>'</p>'</script>yes", "yes"),
    ("<pre>a\n  b</pre>c", "a\n  b\n\nc"),
    ("</p></td></table></ul>a<td>b", "ab"),
    ("<html><head><title>T</title><p>Hello", "Hello"),
    ("<head>\n<meta charset=utf-8><title>T</title><style>p {}</style>\nHello <b>you</b>", "Hello you"),
    ("<head><title>T</title></head><body>Hello", "Hello"),
    ("so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds", "so x=1 holds"),
    ("a<svg><title>t</title><defs><text>no</text></defs><path d='M0'/><text>up</text><text>down</text></svg>b", "a\nup\ndown\nb"),
    ("<div>" * 5000 + "deep", "deep"),
])
def test_page_layout(html, text):
    assert html_text.PageText(convert_charrefs=True).render(html) == text


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, None), (1, "<p>a"), (None, "")], "page_id long, html string")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [(1, ""), (1, "a"), (None, "")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_url_verdicts(spark):
    rules = {"bad.com/": "block", "bad.com/fine/": "allow", "good.org/": "allow"}
    link = '<a href="http://{}/x">'.format
    pages = spark.createDataFrame([
        (1, "http://WWW.Bad.com/a?b", ""), (2, "http://bad.com/fine/1", ""), (3, "https://good.org/#x", link("friend.net") * 3),
        (4, "http://friend.net/p", ""), (5, "http://spam.net/p", link("www.bad.com")), (6, "http://alone.net", None),
        (7, None, None), (8, "no scheme", ""), (8, "no scheme", ""), (9, "http://notbad.com/", ""), (10, "http://bad.com", ""),
    ], "page_id long, url string, html string")
    got = Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, rules).collect())
    assert got == Counter([
        (1, "www.bad.com", "/a", "bad.com/", "block"), (2, "bad.com", "/fine/1", "bad.com/fine/", "allow"),
        (3, "good.org", "/", "good.org/", "allow"), (4, "friend.net", "/p", None, "allow"), (5, "spam.net", "/p", None, "block"),
        (6, "alone.net", "", None, "allow"), (7, "", "", None, "allow"), (8, "", "", None, "allow"), (8, "", "", None, "allow"),
        (9, "notbad.com", "/", None, "allow"), (10, "bad.com", "", None, "allow")])
    assert hosts.judge_urls(pages.limit(0), rules).count() == 0


def test_distrust_reaches_hosts_many_links_away(spark):
    chain = [(0, "http://bad.com/", "")] + [
        (i, f"http://h{i}.net/", f'<a href="//{"bad.com" if i == 1 else f"h{i - 1}.net"}/x?u=http://good.org/">') for i in range(1, 21)]
    pages = spark.createDataFrame(chain, "page_id long, url string, html string")
    assert {r.verdict for r in hosts.judge_urls(pages, {"bad.com/": "block"}).collect()} == {"block"}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (201, 200), (200, 201)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {201: 200}


def test_samples_follow_the_lattice_without_replacement(tokenizer_dir):
    pieces = segmentation.Pieces(open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb").read())
    n = 4000
    seeds = segmentation.mix(np.arange(n, dtype=np.uint64))
    drawn = defaultdict(list)
    for text, _, ids, log_p, inclusion in segmentation.sample_texts(pieces, pa.array(["the to"] * n), seeds, 3):
        drawn[text].append((tuple(ids.tolist()), log_p, inclusion))
    assert all(len({s[0] for s in samples}) == 3 for samples in drawn.values())
    chance = {s[0]: np.exp(s[1]) for samples in drawn.values() for s in samples}
    first = Counter(samples[0][0] for samples in drawn.values())
    for ids, p in chance.items():
        assert first[ids] / n == pytest.approx(p, abs=0.02)
    assert np.mean([sum(np.exp(p - q) for _, p, q in samples) for samples in drawn.values()]) == pytest.approx(1, abs=0.02)


def test_segmentations_decode_to_the_text(odd_texts, odd_documents, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    drawn = segmentation.sample_segmentations(odd_documents, model, k=2)
    got = drawn.filter("sample = 1").select("doc_id", segmentation.decode(drawn.ids, model).alias("text")).collect()
    assert Counter(map(tuple, got)) == Counter((d, t or "") for d, t in odd_texts)
