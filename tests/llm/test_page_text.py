"""Main text of pages as they are found on the web. All pages are made up for these tests."""

import random
import time

import pytest

from ledgerops.llm.page_text import align, article_blocks, extract_main_text, parse_page

TEXT = "<h1>Title</h1><p>The first part of a story.</p><p>The second part of it.</p>"
READ = "Title\nThe first part of a story.\nThe second part of it."


def blocks(html):
    shape, nodes, linked, texts = parse_page(html)
    return "\n".join(texts[i] for i in article_blocks(shape, nodes, linked, texts)[0])


@pytest.mark.parametrize("html", [
    f'<body class="single has-sidebar">{TEXT}',
    f'<body class="sidebar menu">{TEXT}',
    f'<div class="content no-sidebar">{TEXT}</div><div class="sidebar">Other stories</div>',
    f'<div class="sidebar-left">{TEXT}</div>',
    f'<form action="/"><nav>Home</nav>{TEXT}<div class="search">Find</div></form>',
    f'<form><article>{TEXT}</article></form><form>Your name</form>',
    "<header>Site</header><article><header><h1>Title</h1></header><p>The first part of a story.</p><p>The second part of it.</p></article>",
    '<div><h1><a href="/1">Title</a></h1><p>The first part of a story.</p><p>The second part of it.</p></div>',
    f'<div>{TEXT}</div><article class="card">Another story</article>',
    f'<article>{TEXT}</article><div class="ad">{"Buy this now. " * 50}</div>',
    f'<article>{TEXT}</article><div id="comments"><article>{"I think so too. " * 50}</article></div>',
    f'<ul><li><a href="/">Home</a><li><a href="/b">News</a></ul><div>{TEXT}</div>',
    f"<!-->{TEXT}<!-- left open",
    f"<noscript>{TEXT}",
    f"<svg/>{TEXT}<svg><title>x</title></svg><iframe src=x></iframe>",
    f'<a title="a > b"></a>{TEXT}<p class="x',
])
def test_article_of_one_page(html):
    assert blocks(html) == READ


def test_a_short_marked_teaser_beside_a_long_article():
    story = "A long story goes on and on. " * 40
    assert story.strip() in blocks(f"<div><p>{story}</p></div><article>Next</article>")


@pytest.mark.parametrize("piece", ["<div>", "<a ", '<a "', '<a ">" ', "<svg>", "<!-", "</table><div>", "<p class='x' ", "<tr><td>", "<", "class= "])
def test_time_is_linear(piece):
    started = time.process_time()
    for html in (piece * 50_000, "<b " + piece * 50_000 + ">"):
        shape, nodes, linked, texts = parse_page(html)
        article_blocks(shape, nodes, linked, texts)
        align(shape, shape)
    assert time.process_time() - started < 10


def test_alignment_has_as_many_partners_as_trying_all_choices():
    def best(tree, other, a, b):
        table = {}
        below, others = [n for n, (p, _) in enumerate(tree) if p == a], [n for n, (p, _) in enumerate(other) if p == b]
        for i in range(len(below) + 1):
            for j in range(len(others) + 1):
                both = i and j and tree[below[i - 1]][1] == other[others[j - 1]][1]
                table[i, j] = max(table.get((i - 1, j), 0), table.get((i, j - 1), 0),
                                  table[i - 1, j - 1] + best(tree, other, below[i - 1], others[j - 1]) if both else 0)
        return 1 + table[len(below), len(others)]

    draw = random.Random(2)
    for _ in range(300):
        trees = []
        for _ in range(2):
            tree = [(-1, ". page")]
            for _ in range(draw.randrange(1, 14)):
                node = (draw.randrange(len(tree)), ". " + draw.choice("abcde"))
                if node not in tree:
                    tree.append(node)
            trees.append(tree)
        tree, other = trees
        partner = align(*("\n".join(f"{p} {label}" for p, label in t) for t in trees))
        assert sum(p >= 0 for p in partner) == best(tree, other, 0, 0)
        for node, place in enumerate(partner):
            assert place < 0 or tree[node][1] == other[place][1] and (not node or partner[tree[node][0]] == other[place][0])
            assert all(p < place for n, p in enumerate(partner[:node]) if place >= 0 <= p and tree[n][0] == tree[node][0])


def test_template_texts_of_two_layouts_and_copies(spark):
    story = lambda i: f"Story {i} tells of a river and of stones, at some length."
    usual = [f"<div class=text><p>Read our rules.</p><p>{story(i)}</p><p>Part {i}</p></div>" for i in range(20)]
    other = [f"<section><p>{story(i)}</p><p>Written for our shop.</p></section>" for i in range(20, 23)]
    copies = [f"<div class=text><p>{story(0)}</p><p>The same end.</p><p>Copy {i}</p></div>" for i in range(9)]
    rows = [(i, "http://a.example.org/", html) for i, html in enumerate(usual + other)]
    rows += [(100 + i, "http://b.example.org/", html) for i, html in enumerate(copies)] + [(200, "http://c.example.org/", "<div>" * 1_200 + "deep")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == ({i: f"{story(i)}\nPart {i}" for i in range(20)} | {i: story(i) for i in range(20, 23)}
                     | {100 + i: f"{story(0)}\nThe same end.\nCopy {i}" for i in range(9)} | {200: "deep"})
