"""Hand-written pages for the tests. All names and values are made up."""

LISTING = """<ul>
<li data-type="city" data-slug="{slugName}"><a href="/{slugName}">template</a></li>
<li data-type="city" data-slug="alba"><a href=" /alba ">Alba</a></li>
<li data-type="ad"><a href="/ad">ad</a></li>
<li data-type="city" data-slug="no-link"></li>
<li data-type="city" data-slug="brio"><a href="/brio">Brio</a></li>
</ul>"""

DETAIL = """<div class="text"><h1>Alba</h1><h2>Norland</h2></div>
<div class="tabs"><div class="ul">
<h2 class="li"><a>Scores</a></h2><h2 class="li"><a>Digital Nomad Guide</a></h2>
<h2 class="li"><a>Cost of Living</a></h2><h2 class="li"><a>Pros and Cons</a></h2>
<h2 class="li"><a>Reviews</a></h2><h2 class="li"><a>Weather</a></h2><h2 class="li"><a>Photos</a></h2>
<h2 class="li"><a>Near</a></h2><h2 class="li"><a>Next</a></h2><h2 class="li"><a>Similar</a></h2>
<h2 class="li"><a>Chat</a></h2>
</div></div>
<div class="tab-scroller-container"><div class="tab-scroller">
<div class="tab tab-ranking show"><table class="details">
<tr><td class="key">⭐ Overall Score</td><td class="value"><div><div class="filling" style="width:90%">4.5/5 (Rank #12)</div></div></td></tr>
<tr><td class="key">\U0001f4b5&nbsp;Cost</td><td class="value"><div><div class="filling" style="width:">$1,200 / mo</div></div></td></tr>
</table></div>
<div class="tab tab-digital-nomad-guide"><table class="details">
<tr><td class="key">\U0001f30d Continent</td><td class="value"><a href="/europe">Europe</a></td></tr>
</table></div>
<div class="tab editable tab-cost-of-living double-width"><table class="details">
<tr><td class="key">☕ Coffee</td><td class="value">$2</td></tr>
<tr><td class="key">☕ Coffee</td><td class="value">$3</td></tr>
</table></div>
<div class="tab tab-pros-cons"><div><p> Safe </p><p>Safe</p></div><div><p>Hilly</p></div></div>
<div class="tab tab-reviews"><div class="review" itemprop="review">
<meta itemprop="datePublished" content="2021-03-04"><div class="review-text">Quiet &amp; calm</div>
</div></div>
<div class="tab tab-weather"><table class="climate">
<tr><td></td><td>Jan</td><td>Feb</td></tr>
<tr><td>Feels</td><td><span class="metric">9°C</span><span>cold</span></td><td><span class="metric">14°C</span><span>mild</span></td></tr>
<tr><td>Rain</td><td><span>wet<br>90mm</span></td><td><span></span></td></tr>
<tr><td>Remote workers</td><td><span>120</span></td><td><span>140</span></td></tr>
</table></div>
<div class="tab tab-photos"><img class="lazyload" data-src="/a.jpg"><img src="/logo.png"></div>
<div class="tab tab-near"><div class="details grid show"><li data-type="city"><div class="text"><h3><a>Port&nbsp;Cado</a></h3></div></li></div></div>
<div class="tab tab-next"><div class="details grid show"></div></div>
<div class="tab tab-similar"><div class="details grid show"><li data-type="city"><div class="text"><h3><a>Port Cado</a></h3></div></li></div></div>
</div></div>"""


def variant(old: str, new: str) -> str:
    """The detail page with one piece of markup replaced."""
    assert old in DETAIL
    return DETAIL.replace(old, new, 1)
