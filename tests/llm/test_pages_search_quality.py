"""Page texts, search, quality and decontamination on made-up rows, and the whole pipeline."""

import numpy as np

import corpus_pipeline
from vitreo.llm.decontamination import contaminated
from vitreo.llm.html_text import main_text, page_texts
from vitreo.llm.quality_model import fit_quality_model, grade
from vitreo.llm.sliced_index import top_k


def test_main_text(spark):
    story = "A long first paragraph of the story, with enough words to stand out from all that is around it on the page."
    page = (f"<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>{story}</div><h1>Big&nbsp;news</h1>"
            f"<p>{story}\n <b>Bold</b> &amp; <i>more</i><script>var a = '<p>no</p>'</script></p><p>End.</p>"
            f"<div id=comments><p>{story}</p></div><footer>&copy; me</footer>")
    assert main_text(page) == f"Big news\n{story} Bold & more\nEnd."
    assert main_text("<nav>a</nav><article><h1>Short</h1><p>x &lt; y</article>") == "Short\nx < y"
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p"), (3, "u", page)], "page_id long, url string, html string")
    assert [r.n_chars > 0 for r in page_texts(pages).orderBy("page_id", "n_chars").collect()][:2] == [False, False]


def test_layout_names_do_not_hide_the_article():
    story = "A long paragraph of the story, with enough words to stand out from all that is around it on the page, and more."
    for names in ('class="layout has-sidebar"', 'class="content no-sidebar"', 'id="search"', 'class="sidebar"'):
        for tag in ("div", "article"):
            page = f"<nav><a>Home</a></nav><div {names}><{tag}><p>{story}</p><p>{story}</p></{tag}></div><div class='related-posts'>Others</div>"
            assert main_text(page) == f"{story}\n{story}"
    assert main_text(f"<form id=aspnetForm><div class=menu><a>Home</a></div><p>{story}</p></form>") == story
    assert main_text(f"<p>{story} {story}</p><div id=comments><p>{story}</p><p>{story}</p><p>{story}</p></div>") == f"{story} {story}"


def test_teasers_do_not_replace_the_story():
    story = "A long paragraph of the story, with enough words to stand out from all that is around it on the page, and more."
    teasers = "".join(f"<article><a href=/{i}>Teaser {i}</a></article>" for i in range(4))
    found = main_text(f"<div><p>{story}</p><p>{story}</p><p>{story}</p></div>{teasers}")
    assert found.startswith(f"{story}\n{story}\n{story}") and "Teaser 3" not in found
    both = main_text(f"<div><p>{story}</p><p>{story}</p></div><article><p>{story}</p><p>The end.</p></article>")
    assert both == f"{story}\n{story}\n{story}\nThe end."


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.3, 6).tolist()) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 330)]
    rows += [(400, None), (401, [float("nan")] * 6), (402, [None] * 6), (403, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in top_k(table, table.where("vec_id % 10 = 0"), k=7, block_rows=100, query_rows=10).collect()]
    usable = {i: np.floor(64 * np.pad(v, (0, 6 - len(v)))) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    wanted = []
    for i in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[i] @ v), j) for j, v in usable.items() if j != i)[:7]
        wanted += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(found) == sorted(wanted)
    assert top_k(table.where("vec_id < 0"), table.where("vec_id < 0")).collect() == []


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    ratings = labels.select("doc_id", grade().alias("grade"))
    model = fit_quality_model(docs, ratings.where("doc_id % 2 = 0"))
    held_out = model.rate(docs).join(ratings.where("doc_id % 2 = 1"), "doc_id").select("grade", "keep").collect()
    share = {g: np.mean([r.keep for r in held_out if r.grade == g]) for g in range(3)}
    assert share[0] < 0.1 and share[1] < 0.15 and share[2] > 0.97
    unrated = fit_quality_model(docs, ratings.where("doc_id < 0"))
    assert unrated.rate(docs.limit(5)).where("keep").count() == 5


def test_changed_questions_are_found_if_the_changes_agree(spark):
    items = spark.createDataFrame([(1, "If Alice buys 12 apples for 3 dollars each then how much does Alice pay today?"), (2, None)],
                                  "item_id long, text string")
    texts = ["Q: If Robert buys 40 apples for 7 euros each then how much does Robert pay today?",
             "Q: If Robert buys 40 apples for 7 euros each then how much does Maria pay today?", None, "", "If Alice buys 12 apples",
             "He asked. If Alice buys 12 apples for 3 dollars each then how much does Alice pay today?"]
    found = contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r["items"]) for r in found) == [(0, [1]), (5, [1])]


def test_one_conflicting_number_leaves_the_other_windows(spark):
    items = spark.createDataFrame(
        [(1, "If Alice buys 12 apples for 3 dollars each then how much does Alice pay today?"),
         (2, "Each box holds 6 red pens and the shop sells every single one of them at noon for exactly 6 coins")],
        "item_id long, text string")
    texts = ["If Alice buys 3 apples for 3 dollars each then how much does Alice pay today?",
             "Each box holds 7 red pens and the shop sells every single one of them at noon for exactly 8 coins"]
    found = contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r["items"]) for r in found) == [(0, [1]), (1, [2])]


def test_pipeline(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "ids", "decoded"]
    assert 0 < found.count() < documents.count() and found.where("length(ids) = 0").count() == 0


def test_pipeline_keeps_rows_without_ids_and_one_of_repeated_rows(spark, sf0001, tmp_path):
    first, second, third = (" ".join(f"{word}{i * i}" for i in range(60)) for word in ("made", "up", "text"))
    rows = [(None, first), (None, second), (10**12, third), (10**12, third)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf0001).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == sorted((str(i), t) for i, t in rows[:3])
