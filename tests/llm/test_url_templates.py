import random
from urllib.parse import urlsplit

from innsight.llm.url_templates import (
    LEAST_URLS, MOST_BLOCKED, MOST_BRANCHES, PRIOR, SIMILAR, UNLABELLED, Rule, judge_urls, template_verdicts,
)

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "shop.org", "/u/")]


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, urls int")
    return {r.page_id: r for r in judge_urls(pages, RULES).collect()}


def test_longest_rule_wins(spark):
    urls = {
        "http://Example.COM/en/1?q=/es/": ("example.com/en/", "block"), "https://a.example.com/en/": ("example.com/en/", "block"),
        "https://www.example.com/en/x#y": ("www.example.com/en/", "allow"), "x://m.www.example.com/en/x": ("www.example.com/en/", "allow"),
        "http://example.com/EN/1": ("com/", "allow"), "http://notexample.com/en/1": ("com/", "allow"),
        "http://example.com?x": (None, "allow"), "http://a.net/es/": ("net/es/", "block"), "http://a.net/en/7": (None, "allow"),
        "no url": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "a://b://c.net/es/": (None, "allow"),
    }
    rows = judged(spark, list(urls) * 2)
    assert len(rows) == 2 * len(urls)
    for i, (url, wanted) in enumerate((list(urls.items())) * 2):
        assert (rows[i].rule, rows[i].verdict) == wanted, url
        if url and url[:4] == "http":
            parts = urlsplit(url)
            assert (rows[i].host, rows[i].path) == (parts.netloc.lower(), parts.path)
    assert (rows[10].host, rows[10].path, rows[11].host) == ("", "", "")


def test_templates_spread_labels_within_their_branch_only(spark):
    blocked = [f"http://shop.org/u/{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}/cart" for i in range(MOST_BRANCHES + 30)]
    others = [f"http://shop.org/news/{i}" for i in range(60)] + [f"http://other.org/u/{i}/cart" for i in range(60)]
    rows = judged(spark, [*blocked, *others, "http://shop.org/u", "http://shop.org//u/zz/cart", "http://shop.org/"])
    verdicts = [rows[i].verdict for i in range(len(rows))]
    assert set(verdicts[:len(blocked)]) == {"block"} and set(verdicts[len(blocked):-3]) == {"allow"}
    assert [(r.rule, r.verdict) for r in (rows[len(rows) - 3], rows[len(rows) - 2], rows[len(rows) - 1])] == [
        (None, "block"), (None, "block"), (None, "allow")]


def test_deep_paths_and_empty_tables(spark):
    rows = judged(spark, ["http://a.org/" + "b/" * 3000, "http://a.org/" + "x" * 50_000])
    assert {r.verdict for r in rows.values()} == {"allow"}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def plain_verdicts(shapes):
    """The whole tree of one host, built node by node."""
    share = lambda urls, labelled, blocked: blocked / (labelled + UNLABELLED * (urls - labelled) + PRIOR)
    found = {}

    def visit(rows, level, above):
        below = {}
        for row in rows:
            if len(row[0]) > level:
                below.setdefault(row[0][level], []).append(row)
            found[row[0]] = above
        if len(below) > MOST_BRANCHES:
            below = {"*": [row for rows in below.values() for row in rows]}
        sums = {k: [sum(row[i] for row in rows) for i in (1, 2, 3)] for k, rows in below.items()}
        groups, last = [], None
        for key in sorted(sums, key=lambda k: (share(*sums[k]), k)):
            n, own = sums[key][0], share(*sums[key])
            if last:
                pooled = (last[0] * last[1] + n * own) / (last[0] + n)
                apart = own - last[1] > SIMILAR * (pooled * (1 - pooled) * (1 / last[0] + 1 / n)) ** 0.5
            if not last or apart:
                groups.append([])
            groups[-1].append(key)
            last = n, own
        for group in groups:
            total = [sum(sums[k][i] for k in group) for i in range(3)]
            for key in group:
                visit(below[key], level + 1, share(*total) if total[0] >= LEAST_URLS else above)

    visit(shapes, 0, share(*(sum(row[i] for row in shapes) for i in (1, 2, 3))))
    return {path: "block" if value >= MOST_BLOCKED else "allow" for path, value in found.items()}


def test_tree_equals_one_built_node_by_node(spark):
    draw = random.Random(5)
    paths = {tuple(draw.choice("abc") for _ in range(draw.randrange(12))) for _ in range(500)}
    paths |= {("many", f"x{chr(97 + i % 26)}{chr(97 + i // 26)}", draw.choice("pq")) for i in range(100)} | {("d",) * 40, ("d",) * 39 + ("e",)}
    shapes = []
    for path in sorted(paths):
        urls = draw.randrange(1, 40)
        labelled = draw.randrange(urls // 2, urls + 1)
        shapes.append((path, urls, labelled, labelled if path[:1] in [("a",), ("d",)] or path[-1:] == ("p",) else draw.randrange(labelled + 1)))
    table = spark.createDataFrame([("h", list(p), *n) for p, *n in shapes],
                                  "host string, segments array<string>, urls long, labelled long, blocked long")
    got = {tuple(r.segments): r.learnt for r in template_verdicts(table).collect()}
    assert got == plain_verdicts(shapes) and set(got.values()) == {"allow", "block"}
