"""Small made-up pages that teach which parts of a page are its main text.

``keep`` marks an element as main text with all it holds; ``drop`` marks a part
inside it that is not.
"""

_WORDS = "The river rose again on Monday, and most of the old town had to move its markets uphill. "
_LONG = f"<p>{_WORDS * 3}</p><p>{_WORDS}</p><p>Nobody minded.</p>"
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'
_TEASER = '<li><a href="/a">Ten bridges to see before summer ends</a></li>'

PAGES = (
    f"<body><nav>{_MENU}</nav><div class='ad'>Buy two lamps, get one free today.</div><article keep><h1>Flood</h1>"
    f"{_LONG}</article><footer>&copy; 2020 Daily River. All rights reserved, with regards from us.</footer></body>",
    f"<body><header class='site-header'><h1>Daily River</h1><p>News since 1901</p></header><nav class='menu'>{_MENU}</nav>"
    f"<main><article keep><header><h1>Flood</h1></header><section>{_LONG}<h2>After the rain</h2><p>{_WORDS}</p>"
    f"<ul><li>boats</li><li>pumps and sand, says the mayor.</li></ul></section></article></main><aside class='sidebar'>"
    f"<h3>Most read</h3><ul>{_TEASER * 3}</ul></aside><footer class='site-footer'><p>Contact us</p></footer></body>",
    f"<body><div id='wrapper'><div id='nav' class='navigation'>{_MENU}</div><div id='content' class='content' keep>"
    f"<h2>Flood</h2>{_LONG}<blockquote><p>It was wet.</p></blockquote></div><div id='sidebar' class='widget'>"
    f"<p>Follow the paper.</p>{_MENU}</div><div id='footer' class='footer'><p>Imprint</p></div></div></body>",
    f"<body><div class='cookie-notice banner'><p>We use cookies to make this site better for you.</p><button>OK</button>"
    f"</div><div class='post' keep><h1 class='title'>Flood</h1><div class='entry-content'>{_LONG}</div></div>"
    f"<section id='comments' class='comments'><h3>2 comments</h3><div class='comment'><p>{_WORDS}</p></div>"
    f"<div class='comment'><p>Well said, thank you.</p></div></section></body>",
    f"<body><main keep><h1>Flood</h1>{_LONG}<div class='share social' drop><a href='#'>Share</a></div>"
    f"<form class='newsletter signup' drop><p>Get our letter every week.</p><label>Mail</label></form>"
    f"<div class='advert promo' drop><p>Lamps for every home, half price.</p></div><table><tr><td>Monday</td><td>3 m</td>"
    f"</tr></table><p>{_WORDS}</p></main><div class='related'><ul>{_TEASER * 2}</ul></div></body>",
    f"<body><form action='/search' class='search'><p>Search this site</p></form><div class='breadcrumb'><a href='/'>Home"
    f"</a></div><div class='article-body' keep>{_LONG}<figure><figcaption>The bridge.</figcaption></figure></div>"
    f"<div class='sponsored ads'><p>{_WORDS}</p></div><div role='alert' class='notice'><p>Our terms have changed.</p></div>"
    f"<div class='copyright'>Daily River 2020</div></body>",
    f"<body keep><h1>Flood</h1>{_LONG}</body>",
    f"<body><div><a href='/'>Home</a> <a href='/news'>News</a></div><div keep><p>{_WORDS}</p></div><div><p>Imprint</p></div>"
    "</body>",
    f"<body><div><div keep><h2>Packing list</h2><ol><li>boots</li><li>{_WORDS}</li></ol></div></div></body>",
    f"<body><article keep><ul><li>boots</li><li>rope</li></ul><p>Rain.</p><table><tr><td>1</td></tr></table></article></body>",
    f"<body><div keep><p>{_WORDS}</p></div></body>",
    f"<body><div class='header top'><p>Daily River</p></div><article class='story' keep><h1>Flood</h1><p>Rain.</p>"
    f"<aside class='pullquote' drop><p>It was wet.</p></aside><div>{_LONG}</div><nav class='pagination' drop>"
    f"<a href='/2'>Next</a></nav><footer class='tags' drop><a href='/t'>rain</a></footer>"
    f"<section class='comments' drop><p>{_WORDS}</p></section></article><div class='popup modal'><p>Subscribe now!</p>"
    f"</div><footer>Imprint<p>{_WORDS}</p></footer></body>",
    "<body><article keep><p>Rain.</p></article></body>",
    f"<body><nav>{_MENU}</nav><article keep><h1>Lists</h1><ul><li>boots</li></ul></article><footer>Imprint</footer></body>",
    "<body><article keep><h1>Rain</h1><p>More of it.</p><div>At night.</div></article><aside>Lamps</aside></body>",
    f"<body><div keep><p>{_WORDS}</p><p>Rain.</p></div></body>",
    f"<body><div keep><h1>Flood</h1><p>{_WORDS}</p><ul><li>boots</li></ul></div><footer>Imprint</footer></body>",
    f"<body><div><div keep><h1>Flood</h1><p>{_WORDS * 2}</p></div></div></body>",
    f"<body keep><p>{_WORDS}</p></body>",
    "<body keep><h1>Rain</h1><p>All day.</p></body>",
)
