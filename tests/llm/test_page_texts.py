"""Pages without an article element, in other languages, or inside wrappers; all made up for the tests."""

import pytest

from riskroll.llm import html_text

ENGLISH = "The story of the town is told in this book, and it was read by all who live in it. " * 2
SWEDISH = "Staden byggdes vid havet under medeltiden, och många människor flyttade dit för att arbeta i hamnen."
JAPANESE = "この町は海のそばに作られ、多くの人々が港で働くために移り住みました。"
MENU = "<nav><a href=x>Home</a> <a href=y>News of the day</a></nav>"
COMMENTS = '<div class="comments"><p>I read it to the end and it was as good as the one that was before it, said a reader.</p></div>'
ADVERT = '<div class="ad"><p>Buy it now and be the first of your friends to have it, for it is the best in the town.</p></div>'


@pytest.mark.parametrize("page", ["<body><form action=x>{}</form></body>", '<body><div class="post share">{}</div></body>',
                                  '<body><div class="widget">{}</div></body>', "<body><div>{}</div></body>"])
@pytest.mark.parametrize("body", [ENGLISH, SWEDISH, JAPANESE])
def test_whole_pages_without_an_article(page, body):
    assert html_text.main_text(page.format(MENU + f"<p>{body}</p>" + COMMENTS + ADVERT)) == body.strip()


@pytest.mark.parametrize("rest", [MENU, COMMENTS, ADVERT, "<form><label>Your name</label><input><label>Your message</label></form>",
                                  "<div>Produkter Tjänster Kontakt Lösningar Karriär Nyheter Investerare Press Hållbarhet Kunder Partners</div>"])
def test_pages_without_a_text(rest):
    assert html_text.main_text(f"<body>{rest}</body>") == ""


def test_paragraphs_that_are_mostly_a_link_stay():
    linked = f'<p>Read more: <a href="x">{ENGLISH[:59]}</a> on the site.</p>'
    page = f"<article><p>{ENGLISH}</p>{linked}<p><a href=x>{ENGLISH}</a></p></article>"
    assert html_text.main_text(page).split("\n") == [ENGLISH.strip(), f"Read more: {ENGLISH[:59]} on the site."]


def test_very_long_and_repeated_pages(spark):
    long = f"<article><p>{ENGLISH * 20_000}</p></article>"
    rows = [(1, long, "x"), (1, long, "x"), (2, None, None)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string")).orderBy("page_id").collect()
    assert [len(r.text) for r in got] == [len(ENGLISH * 20_000) - 1] * 2 + [0]
