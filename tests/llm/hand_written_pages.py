"""Synthetic pages covering many site layouts. They are held out to evaluate the extractor and never used for training.

Each block of a page's main content is delimited by « and ».
"""

import re

PARAGRAPH_A = "«The council voted on Tuesday to rebuild the old footbridge, which has been closed since the spring floods.»"
B = "«Work is due to begin in May and should take about nine months, provided that the river stays low in summer.»"
C = "«Residents on the east bank, who now walk two miles to the nearest crossing, said the decision was long overdue.»"
D = "«A second plan, for a wider bridge with a cycle lane, was set aside because it would have cost twice as much.»"
READER_COMMENT = "About time too. My grandmother used to cross there every morning, and she always said it would fall down."
ABOUT_TEXT = "We are a small team of volunteers who have been writing about the valley and its people for twenty years."
NAV_LINKS = " ".join(
    f'<a href="/{name}">{name}</a>'
    for name in ("Home", "News", "Sport", "Culture", "Contact")
)
HEADLINE_ITEMS = "".join(
    f'<li><a href="#">{name}</a></li>'
    for name in ("Ferry fares rise", "School opens", "Mill for sale")
)

PAGES = {
    "blog theme": f"""<div id="page" class="site"><header id="masthead"><p class="site-title"><a>Valley Notes</a></p>
        <p class="site-description">Just another weblog</p></header><div id="content" class="site-content">
        <main id="main"><article class="post type-post"><header class="entry-header"><h1>«A new bridge»</h1>
        <div class="entry-meta">Posted on <a>3 March</a></div></header><div class="entry-content"><p>{PARAGRAPH_A}</p><p>{B}</p>
        </div><footer class="entry-footer">Filed under <a>Roads</a></footer></article><div class="comments-area">
        <ol><li><p>{READER_COMMENT}</p></li></ol></div></main><aside class="widget-area"><p>{ABOUT_TEXT}</p></aside></div></div>""",
    "encyclopedia": f"""<div id="site-head">{NAV_LINKS}</div><div id="content" role="main"><h1>«Mill Bridge»</h1>
        <div id="bodyContent"><p>{PARAGRAPH_A}</p><h2><span id="History">«History»</span></h2><p>{B}</p><p>{C}</p>
        <h2 id="Social_impact">«Social impact»</h2><p>{D}</p></div></div><div id="panel"><ul>{HEADLINE_ITEMS}</ul></div>""",
    "manual": f"""<nav class="side"><ul>{HEADLINE_ITEMS}</ul></nav><div class="document">
        <div class="body"><section id="sessions">
        <h1>«Sessions»</h1><p>{PARAGRAPH_A}</p><section id="cookies"><h2>«Cookies»</h2><p>{B}</p><div class="highlight">
        <pre>«session.open(path)»</pre></div></section><section id="login"><h2>«Login»</h2><p>{C}</p></section>
        </section></div></div><div class="footer">Built with a site generator.</div>""",
    "paper": f"""<header>{NAV_LINKS}</header><article><h1>«Crossing rivers»</h1><section id="abstract"><h2>«Abstract»</h2>
        <p>{PARAGRAPH_A}</p></section><section id="related-work"><h2>«2 Related work»</h2><p>{B}</p></section>
        <section id="discussion"><h2>«5 Discussion»</h2><p>{C}</p><p>{D}</p></section></article>""",
    "old tables": f"""<table width="100%"><tr><td colspan="2"><center>{NAV_LINKS}</center></td></tr><tr><td width="150">
        <a>Archive</a><br><a>Guestbook</a><br><a>Links</a></td><td><h2>«Bridge news»</h2><font size="2">{PARAGRAPH_A}<br><br>{B}
        <br><br>{C}</font></td></tr></table>""",
    "server form": f"""<form id="pageForm"><div id="hdr">{NAV_LINKS}</div><div id="ctl00_Main"><h2>«Notice of works»</h2>
        <p>{PARAGRAPH_A}</p><p>{B}</p><p>{C}</p></div><div id="ftr"><a>Privacy</a> | <a>Terms</a></div></form>""",
    "utility classes": f"""<div class="flex top-0 sticky">{NAV_LINKS}</div><div class="mx-auto max-w-2xl">
        <h1 class="text-3xl">«Bridge to reopen»</h1><p class="mt-4 text-lg">{PARAGRAPH_A}</p><p class="mt-4">{B}</p>
        <p class="border-top pt-4">{C}</p></div><div class="text-xs"><a>Imprint</a> <a>Privacy</a></div>""",
    "grid": f"""<nav class="navbar">{NAV_LINKS}</nav><div class="container"><div class="row"><div class="col-md-8">
        <h1>«Bridge vote»</h1><p class="lead">{PARAGRAPH_A}</p><p>{B}</p><p>{C}</p></div><div class="col-md-4"><div class="card">
        <h5>Archives</h5><ul>{HEADLINE_ITEMS}</ul></div></div></div></div>""",
    "recipe": f"""<header>{NAV_LINKS}</header><main><h1>«Barley soup»</h1><p>{PARAGRAPH_A}</p>
        <h2>«Ingredients»</h2><ul><li>«200 g barley»
        <li>«2 carrots»<li>«1 onion»</ul><h2>«Method»</h2><ol><li>{B}<li>{C}</ol><div class="share-buttons"><a>Print</a>
        <a>Mail</a></div></main><footer>{ABOUT_TEXT}</footer>""",
    "newspaper": f"""<div class="cookie-banner"><p>{ABOUT_TEXT}</p><button>Accept</button></div><nav>{NAV_LINKS}</nav><article>
        <h1>«Bridge plan passes»</h1><p class="standfirst">{PARAGRAPH_A}</p><div class="article-body"><p>{B}</p>
        <div class="ad-container"><span>Advertisement</span></div><p>{C}</p><aside><h3>Read more</h3><ul>{HEADLINE_ITEMS}</ul>
        </aside><p>{D}</p></div></article><section class="most-popular"><h2>Most read</h2><ol>{HEADLINE_ITEMS}</ol></section>""",
    "generated names": f"""<div id="root"><div class="css-1x9"><div class="css-k2">{NAV_LINKS}</div><div class="css-77a">
        <h1 class="css-h">«Over the water»</h1><div class="css-p"><p>{PARAGRAPH_A}</p></div><div class="css-p"><p>{B}</p></div>
        <div class="css-p"><p>{C}</p></div></div></div></div>""",
    "press release": f"""<div id="top">{NAV_LINKS}</div><div id="breadcrumbs"><a>Home</a> &gt; Press</div><div id="main">
        <h1>«Statement on the bridge»</h1><p>{PARAGRAPH_A}</p><blockquote><p>{C}</p></blockquote><p>{B}</p></div>
        <div id="legal">All rights reserved.</div>""",
    "poem": f"""<nav>{NAV_LINKS}</nav><article><h1>«Low water»</h1>
        <p>«The stones come up for air,»<br>«the heron waits.»</p>
        <p>«Nobody crosses now.»<br>«It is too late.»</p></article><footer>{ABOUT_TEXT}</footer>""",
    "questions": f"""<header>{NAV_LINKS}</header><main><h1>«Questions about the works»</h1><dl><dt>«When do they start?»
        <dd>{B}<dt>«Why not a wider bridge?»<dd>{D}</dl></main><footer><ul>{HEADLINE_ITEMS}</ul></footer>""",
    "results": f"""<div class="menu">{NAV_LINKS}</div><div class="content"><h1>«How they voted»</h1><p>{PARAGRAPH_A}</p><table><tr>
        <th>«Ward»<th>«Votes»<tr><td>«East»<td>«7»<tr><td>«West»<td>«4»</table><p>{D}</p></div>""",
    "privacy policy": f"""<nav>{NAV_LINKS}</nav><main><h1>«Privacy»</h1><p>{PARAGRAPH_A}</p><h2 id="cookies">«Cookies»</h2><p>{B}</p>
        <h2 id="advertising">«Advertising»</h2><p>{C}</p><h2 id="consent">«Consent»</h2><p>{D}</p></main>""",
    "long thread": f"""<div class="post"><h2>«Bridge again»</h2><p>{PARAGRAPH_A}</p></div><div id="comments"><h3>4 responses</h3>
        {f'<div class="comment"><b>Reader</b><p>{READER_COMMENT}</p></div>' * 4}</div>""",
    "reader discussion": f"""<article><h1>«Bridge or ferry»</h1><p>{PARAGRAPH_A}</p><p>{B}</p>
        </article><section class="discussion">
        <h2>Join in</h2>{f'<div><div><a>reader</a></div><p>{READER_COMMENT}</p></div>' * 3}</section>""",
    "two columns": f"""<div class="site-header">{NAV_LINKS}</div><div class="layout-sidebar-right"><div class="primary">
        <h2>«Bridge diary»</h2><p>{PARAGRAPH_A}</p><p>{B}</p><p>{C}</p></div><div class="sidebar"><p>{ABOUT_TEXT}</p></div></div>""",
    "newsletter box": f"""<article><h1>«Nine months of noise»</h1><p>{PARAGRAPH_A}</p>
        <div class="newsletter"><h3>Stay informed</h3>
        <p>{ABOUT_TEXT}</p><form><input><button>Join</button></form></div><p>{B}</p></article>""",
    "cards below": f"""<main><article><h1>«Spanning the gap»</h1><p>{PARAGRAPH_A}</p><p>{B}</p>
        </article><div class="related-posts">
        {f'<article><h3><a>Ferry fares rise</a></h3><p>{ABOUT_TEXT}</p></article>' * 3}</div></main>""",
    "plain report": f"""<h1>«Annual report»</h1><h2>«1. Roads»</h2><p>{PARAGRAPH_A}<p>{B}<h2>«2. Money»</h2><p>{D}<hr>
        <address>Maintained by the clerk</address>""",
    "folded parts": f"""<nav>{NAV_LINKS}</nav><main><h1>«Diversions»</h1><p>{PARAGRAPH_A}</p><details><summary>«On foot»</summary>
        <p>{C}</p></details><details><summary>«By bicycle»</summary><p>{D}</p></details></main>""",
    "custom elements": f"""<site-bar>{NAV_LINKS}</site-bar><page-view><story-text><h1>«Steel arrives»</h1><p>{PARAGRAPH_A}</p>
        <p>{B}</p></story-text></page-view><site-end><a>Jobs</a> <a>Help</a></site-end>""",
    "roles": f"""<div role="banner">Valley Notes</div><div role="navigation">{NAV_LINKS}</div><div role="main">
        <h1>«Piers poured»</h1><p>{PARAGRAPH_A}</p><p>{B}</p></div><div role="complementary"><p>{ABOUT_TEXT}</p></div>
        <div role="contentinfo">Since 2004</div>""",
    "interview": f"""<header>{NAV_LINKS}</header><div class="story"><h1>«The engineer speaks»</h1><p><b>«Why now?»</b></p>
        <p>{PARAGRAPH_A}</p><p><b>«And when?»</b></p><p>{B}</p><p>«Thank you.»</p></div><div class="tags"><a>roads</a></div>""",
    "change log": f"""<div class="topbar">{NAV_LINKS}</div><div class="markdown"><h1>«Changes»</h1><h2>«Version 2»</h2><ul>
        <li>{PARAGRAPH_A}<li>{B}</ul><h2>«Version 1»</h2><ul><li>{C}<li>«First release.»</ul></div>""",
    "another script": f"""<div class="nav">{NAV_LINKS}</div><div class="kiji"><h1>«橋の工事が始まる»</h1>
        <p>«市議会は火曜日、昨年の洪水で閉鎖された古い歩道橋を架け替えることを決めた。»</p>
        <p>«工事は五月に始まり、九か月ほどかかる見込みだ。»</p></div><div class="copyright">無断転載を禁じます</div>""",
    "public service": f"""<a class="skip-link" href="#m">Skip to content</a><header>{NAV_LINKS}</header><main id="m">
        <h1>«Report a damaged bridge»</h1><p>{PARAGRAPH_A}</p><div class="inset-text">{B}</div><p>{C}</p></main>
        <div class="feedback"><h2>Is this page useful?</h2><button>Yes</button><button>No</button></div>""",
    "mailing": f"""<center><table><tr><td><a>View in browser</a></td></tr><tr><td><table><tr><td><h1>«March letter»</h1>
        <p>{PARAGRAPH_A}</p><p>{B}</p><p>{C}</p></td></tr></table></td></tr><tr><td>
        <a>Unsubscribe</a></td></tr></table></center>""",
    "about the author": f"""<article><h1>«A short walk»</h1><div class="prose"><p>{C}</p><p>{D}</p></div>
        <div class="author-bio"><p>{ABOUT_TEXT}</p></div><nav class="pager"><a>Older</a> <a>Newer</a></nav></article>""",
    "overlay": f"""<div class="modal"><h2>Before you go</h2><p>{ABOUT_TEXT}</p></div><div class="wrap"><div class="text">
        <h1>«Opening day»</h1><div>{PARAGRAPH_A}</div><div>{B}</div><div>{C}</div></div><ul class="more">{HEADLINE_ITEMS}</ul></div>""",
    "photo essay": f"""<nav>{NAV_LINKS}</nav><article><h1>«The site in winter»</h1><figure><img src="a.jpg">
        <figcaption>«The first pier.»</figcaption></figure><p>{PARAGRAPH_A}</p><figure><img src="b.jpg">
        <figcaption>«Ice on the weir.»</figcaption></figure></article><footer>{ABOUT_TEXT}</footer>""",
    "tutorial": f"""<div class="sidebar"><ul>{HEADLINE_ITEMS}</ul></div><main><h1>«Getting started»</h1><p>{PARAGRAPH_A}</p>
        <pre><code>«plan = load(path)»</code></pre><div class="admonition note"><p>«Note»</p><p>{B}</p></div>
        <h2 id="more-options">«More options»</h2><p>{D}</p></main>""",
    "job advert": f"""<header>{NAV_LINKS}</header><div class="vacancy"><h1>«Site engineer»</h1><p>{PARAGRAPH_A}</p><h3>«You will»</h3>
        <ul><li>«set out the piers»<li>«check deliveries»<li>«keep the diary»</ul><p>{B}</p></div>
        <footer>{NAV_LINKS}</footer>""",
    "judgment": f"""<div id="menu">{NAV_LINKS}</div><article><h1>«Ferry company against council»</h1>
        <section class="facts"><p>{PARAGRAPH_A}</p></section><section class="legal-analysis"><h2>«The law»</h2><p>{D}</p>
        </section><section class="order"><p>«Appeal dismissed.»</p></section></article>""",
    "news flash": f"""<div class="navbar">{NAV_LINKS}</div><article><h1>«Bridge open»</h1><p>«More soon.»</p></article>
        <aside><p>{ABOUT_TEXT}</p><p>{ABOUT_TEXT}</p></aside>""",
    "live reports": f"""<nav>{NAV_LINKS}</nav><main><h1>«As it happened»</h1><article><h2>«Noon»</h2><p>{PARAGRAPH_A}</p></article>
        <article><h2>«Evening»</h2><p>{C}</p></article></main>""",
    "footnotes": f"""<article><h1>«On crossings»</h1><p>{PARAGRAPH_A}</p><p>{D}</p><hr><ol class="footnotes">
        <li>«Minutes of the council, page 4.»</li></ol></article><div class="site-footer">{ABOUT_TEXT}</div>""",
    "page builder": f"""<div class="header-wrap">{NAV_LINKS}</div><div class="builder"><div class="row"><div class="col">
        <div class="block"><h1>«Our plans»</h1></div></div></div><div class="row"><div class="col"><div class="block">
        <p>{PARAGRAPH_A}</p><p>{B}</p></div></div></div><div class="row"><div class="col"><div class="block"><p>{C}</p>
        <p>{D}</p></div></div></div></div>""",
    "review": f"""<nav>{NAV_LINKS}</nav><article><h1>«The mill café»</h1><p class="drop-cap top-para">{C}</p>
        <div class="sponsored"><a>Book a table today</a></div><p>{D}</p><p class="verdict side-note">«Worth the walk.»
        </p></article><div id="respond"><h3>Leave a reply</h3><form><textarea></textarea></form></div>""",
    "letter": f"""<div><a>Back to the archive</a></div><div><h2>«To the editor»</h2><p>«Sir,»</p><p>{C}</p><p>{D}</p>
        <p>«Yours faithfully»</p></div>""",
    "timetable": f"""<header>{NAV_LINKS}</header><main><h1>«Ferry times»</h1><table><thead><tr><th>«Day»<th>«First boat»
        <tbody><tr><td>«Monday»<td>«6:10»<tr><td>«Sunday»<td>«8:40»</table></main><footer>{ABOUT_TEXT}</footer>""",
    "chapter": f"""<div class="pagination"><a>Previous</a> <a>Next</a></div><div class="chapter"><h3>«Chapter 4»</h3>
        <p>{PARAGRAPH_A}</p><p>«“Never,” she said.»</p><p>«“Why not?”»</p><p>{D}</p></div>
        <div class="pagination"><a>Previous</a> <a>Next</a></div>""",
}


def build_labelled_pages() -> dict[str, tuple[str, list[str]]]:
    """Return each page's HTML and its expected main-content blocks, keyed by page name."""
    annotated_pages = {
        name: f"<html><head><title>Valley Notes</title></head><body>{body}"
        for name, body in PAGES.items()
    }
    return {
        name: (re.sub("[«»]", "", page), re.findall("«(.*?)»", page))
        for name, page in annotated_pages.items()
    }
