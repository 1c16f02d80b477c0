import random

from fundscope.llm import url_filter

PAGES = "page_id long, url string, bad boolean"


def plain_place(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path = rest[end:]
    for c in "?#":
        path = path.split(c)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), path


def plain_rule(host, path):
    fitting = [(len(rule), verdict, rule) for verdict, rule in url_filter.SITE_RULES
               if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith("/" + rule.split("/", 1)[1])]
    return max(fitting)[1:] if fitting else None


def test_places_and_rules_of_odd_urls(spark):
    rng = random.Random(14)
    parts = ["http", "://", "A.Example.org", "example.org", "myexample.org", "x.COM", "com", "/", "/es/", "/en/1", "/fr/", "/de/", "?q=/es/", "#", "\n", "É", ":"]
    urls = [None, "", "no scheme", "http://", "://example.org/es/", "http://example.org/en/12", "http://a.com/de/x://example.org/es/"]
    urls += ["http://" * (k % 2) + "".join(rng.choice(parts) for _ in range(rng.randrange(1, 7))) for k in range(600)]
    frame = spark.createDataFrame([(k, u, None) for k, u in enumerate(urls)], PAGES).withColumn("host", url_filter.F.lit("x"))
    got = {r.page_id: r for r in url_filter.judge_urls(frame).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        host, path = plain_place(url)
        rule = plain_rule(host, path)
        assert (got[k].host, got[k].path) == (host, path), url
        assert (got[k].verdict, got[k].rule) == (rule or ("allow", None)), url


def test_bad_templates_are_blocked_and_similar_ones_merged(spark):
    rng = random.Random(15)
    rows = []
    for k in range(400):
        section = ("news", "blog", "casino", "shop")[k % 4]
        bad = None if k % 5 == 0 else rng.random() < (0.95 if section == "casino" else 0.05)
        rows.append((k, f"https://site.example/{section}/{k}/{'x' * (k % 3)}", bad))
    rows += [(1000 + k, f"https://small.example/{k}", k == 0) for k in range(2)] + [(2000, None, True), (2000, None, True)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, PAGES), rules=()).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    assert all(by_id[k].verdict == ("block" if k % 4 == 2 else "allow") for k in range(400))
    assert by_id[4].template.startswith("/news/*")
    assert by_id[0].template != by_id[9].template and by_id[0].bad_share == by_id[9].bad_share  # news and blog are alike
    assert by_id[1000].verdict == "allow"  # one bad page of two says little


def test_small_and_deep_bad_sections_of_a_large_host_are_blocked(spark):
    rng = random.Random(16)
    start = "https://large.example/"
    urls = [(f"news/{k}", False) for k in range(6000)] + [(f"casino/{k}", True) for k in range(100)]
    urls += [(f"a/b/c/d/e/{'casino' if k % 2 else 'news'}/{k}", k % 2 == 1) for k in range(400)]
    urls += [(f"topic{k % 150}/{k}", rng.random() < k % 150 / 300) for k in range(6000)]  # shares from none to half, without a gap
    rows = [(k, start + path, bad) for k, (path, bad) in enumerate(urls)]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES), rules=()).collect()}
    assert all((got[k] == "block") == ("casino" in path) for k, (path, _) in enumerate(urls) if "topic" not in path)


def test_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_templates_equal_plain_tree_with_very_long_paths(spark):
    rng = random.Random(17)
    paths = {("a", "/" + "/".join(rng.choice("xyz") + str(rng.randint(0, 5) // 4) for _ in range(rng.randint(0, 4)))): rng.randint(1, 9) for _ in range(200)}
    paths |= {("trap", "/" + "/".join(["loop"] * k)): 1 for k in range(15, 30)} | {("b", "/" + "/".join(map(str, range(60)))): 3}

    def template(host, path):
        segments, out = [s for s in path.split("/") if s], []
        group = {key: ([s for s in key[1].split("/") if s], n) for key, n in paths.items() if key[0] == host}
        for depth, segment in enumerate(segments):
            held = {}
            for parts, n in group.values():
                if len(parts) > depth:
                    held[parts[depth]] = held.get(parts[depth], 0) + n
            fixed = held[segment] >= url_filter.MIN_PAGES
            group = {k: v for k, v in group.items() if len(v[0]) > depth and (v[0][depth] == segment if fixed else held[v[0][depth]] < url_filter.MIN_PAGES)}
            out.append(segment if fixed else "*")
        return out

    df = spark.createDataFrame([(h, p, n) for (h, p), n in paths.items()], "host string, path string, pages long")
    got = {(r.host, r.path): r.template for r in url_filter.path_templates(df).collect()}
    assert got == {key: template(*key) for key in paths}
