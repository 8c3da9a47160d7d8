"""Boilerplate of a host is found over all its pages, however many and wherever stored."""

import random

from starload.llm.pages import SHARED_WORDS, SHARING_PAGES, main_text


def without_shared(pages: list[list[str]]) -> list[str]:
    """Compares every run of words of every page with all others."""
    holders: dict[tuple, set] = {}
    for page in pages:
        for block in page:
            words = block.split()
            for i in range(len(words) - SHARED_WORDS + 1):
                holders.setdefault(tuple(words[i : i + SHARED_WORDS]), set()).add(tuple(page))
    texts = []
    for page in pages:
        kept = []
        for block in page:
            words = block.split()
            shared = [i for i in range(len(words) - SHARED_WORDS + 1) if len(holders[tuple(words[i : i + SHARED_WORDS])]) >= SHARING_PAGES]
            kept += [w for k, w in enumerate(words) if not any(i <= k < i + SHARED_WORDS for i in shared)]
        texts.append(" ".join(kept))
    return texts


def test_host_text_equals_brute_force(spark):
    # Made up for the test: pages of random blocks, with notices that some of them share.
    draw = random.Random(11)
    words = [f"w{i}" for i in range(200)] + ["é", "ß"]
    notices = [" ".join(draw.choices(words, k=n)) for n in (7, 8, 12, 30)]
    pages = {"a.example": [], "b.example": []}
    for host in pages:
        for _ in range(60):
            own = [" ".join(draw.choices(words, k=draw.randint(1, 25))) for _ in range(3)]
            pages[host].append([*own[:2], *[n for n in notices if draw.random() < 0.06], own[2] + " " + draw.choice(notices)])
        pages[host] += [pages[host][0]] * 5
    rows, want = [], {}
    for host, of_host in pages.items():
        for blocks, text in zip(of_host, without_shared(of_host), strict=True):
            want[len(rows)] = text
            rows.append((len(rows), f"https://{host}/{len(rows)}", "".join(f"<div>{b}</div>" for b in blocks), "x"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(5)
    assert {r["page_id"]: r["text"] for r in main_text(table).collect()} == want
    assert main_text(table.limit(0)).count() == 0


def test_articles_are_compared_over_their_host(spark):
    # Made up for the test: a notice and a quoted licence stand in articles of several pages.
    notice = "<article><h2>Notice</h2><p>our shop is closed on all public holidays this year</article>"
    licence = "you may copy and share this text as long as you name us"
    stories = [f"story {i} tells what happened on day {i} in town {i} and who saw it" for i in range(5)]
    rows = [(i, "http://a.example/x", f"<main>{notice}<article><p>{s}<p>{licence}</article></main>") for i, s in enumerate(stories)]
    rows += [(10, "http://a.example/y", notice), (11, "http://b.example/y", f"{notice}<article>x</article>"), (12, "http://a.example/z", f"<div>{licence}</div><div>own words</div>")]
    shown = "Notice our shop is closed on all public holidays this year"
    want = {i: f"{s} {licence}" for i, s in enumerate(stories)} | {10: shown, 11: f"{shown} x", 12: "own words"}
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    assert {r["page_id"]: r["text"] for r in found} == want
