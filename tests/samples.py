"""Small sample input rows. All sites, names and malformed values are synthetic test data."""

import csv
import io
from datetime import datetime, timedelta

from ringside.schemas import RAW_FIGHT_COLUMNS

SITE_URL = "http://ring.example"
START_TIME = datetime(2025, 1, 10)

# High enough to avoid ID collisions in the tables that the edge-case rows are appended to.
_FIRST_ID = 10**12


def make_fight(link: str = "f", /, **values) -> dict:
    """Build a valid raw fight record with the given column overrides."""
    defaults = (
        *(
            link,
            "March 02, 2024",
            "Town, Shire, Land",
            "KO/TKO",
            "2",
            "1:30",
            "3 Rnd (5-5-5)",
        ),
        *(
            "Ref One",
            "Punch",
            "Ann Alder",
            "Bo Birch",
            '"The Axe"',
            "",
            "W",
            "L",
            "1",
            "0",
        ),
        *(
            "6 of 9",
            "3 of 8",
            "7 of 11",
            "5 of 10",
            "3 of 4",
            "1",
            "2",
            "1 of 2",
            "1",
            "1",
        ),
        *("1:05", "0:00"),
    )
    return dict(zip(RAW_FIGHT_COLUMNS, defaults, strict=True)) | values


def update(update_id: int, hours: int, link: str = "f", /, **values) -> dict:
    """Build a fight update record scraped `hours` hours after START_TIME."""
    scraped_at = START_TIME + timedelta(hours=hours)
    return {
        "update_id": update_id,
        "scraped_at": scraped_at,
        **make_fight(link, **values),
    }


def make_fetch(
    fetch_id: int, path: str, html: str | None, hours: int = 0, **values
) -> dict:
    """Build a fetch record for a page on the sample site, successful by default."""
    return {
        "fetch_id": fetch_id,
        "url": SITE_URL + path,
        "fetched_at": START_TIME + timedelta(hours=hours),
        "status": 200,
        "redirect_to": None,
        "html": html,
    } | values


def make_link(
    link_id: int,
    href: str | None,
    parent_url: str | None = f"{SITE_URL}/a/b?q=1",
    hours=0,
) -> dict:
    """Build a `found_links` record."""
    found_at = START_TIME + timedelta(hours=hours)
    return {
        "link_id": link_id,
        "found_at": found_at,
        "parent_url": parent_url,
        "pos": 0,
        "href": href,
    }


def start(
    start_id: int = 1, n_pages: int | None = 1, template=SITE_URL + "/events?page={p}"
) -> dict:
    """Build a `crawl_starts` record that defines the seed URLs of a crawl."""
    return {"start_id": start_id, "url_template": template, "n_pages": n_pages}


def make_listing_page(*hrefs: str, head: str = "") -> str:
    anchors = "".join(
        f'<a class="b-link b-link_style_black" href="{h}">Event</a>' for h in hrefs
    )
    return (
        f"<html><head><title> List </title>{head}</head><body>{anchors}</body></html>"
    )


def make_event_page(
    *win_hrefs: str, date="March 02, 2024", location="Town, Land", drawn=()
) -> str:
    items = "".join(
        f'<li class="b-list__box-list-item"> <i>Label:</i> {value} '
        for value in (date, location)
        if value is not None
    )
    anchors = [
        f'<a class="b-flag_style_green b-flag" href="{href}">win</a>'
        for href in win_hrefs
    ]
    anchors += [f'<a class="b-flag" href="{href}">draw</a>' for href in drawn]
    return f"<html><body><ul>{items}</ul>{''.join(anchors)}</body></html>"


def make_fight_page(
    name="Ann Alder", referee="<span> Ref One </span>", cells=9, details="Punch"
) -> str:
    fighters = "".join(
        f'<div class="b-fight-details__person"><i class="b-fight-details__person-status">{result}'
        f'</i><h3><a>{fighter}</a></h3><p class="b-fight-details__person-title"> </p></div>'
        for fighter, result in ((name, "W"), ("Bo Birch", "L"))
    )
    totals = "".join(f"<td><p>{n} of 9</p><p>{n}:00</p>" for n in range(cells))
    return f"""<html><body><section><div><div><div>{fighters}</div>
        <div class="b-fight-details__content"><p>
          <i class="b-fight-details__text-item_first"> <i>Method:</i> <i> KO/TKO </i> </i>
          <i> <i>Round:</i> 2 </i> <i> <i>Time:</i> 1:30 </i> <i> <i>Format:</i> 3 Rnd (5-5-5) </i>
          <i> <i>Referee:</i> {referee} </i></p>
          <p> <i>Details:</i> {details} </p></div>
        <section></section><section><table><tbody><tr>{totals}</tr></tbody></table></section>
        <section><table><tbody><tr><td>1<td><p>1 of 2</tr><tr></tr></tbody></table></section>
        </div></div></section></body></html>"""


def make_csv_text(header, *records, line_end: str = "\n") -> str:
    """Serialize raw fight records as CSV. Header fields may use any case and contain spaces."""
    buffer = io.StringIO()
    names = [name.strip().lower().replace(" ", "_") for name in header]
    rows = [[record.get(name) for name in names] for record in records]
    csv.writer(buffer, lineterminator=line_end).writerows([header, *rows])
    return buffer.getvalue()


def make_edge_case_fetches() -> list[dict]:
    """Build fetch records that exercise every crawl traversal and fetch log rule."""
    scorecard = '<i class="b-fight-details__text-item">{}</i>'.format
    scores = (
        scorecard("<span> Judge </span> 29 - 28. ")
        + scorecard("9" * 20 + " - 1")
        + scorecard("30-27")
    )
    split_decision = "".join(
        scorecard(f"<span>Judge {n}</span>{n} - 28") for n in (27, 29, 30)
    )
    event_hrefs = (
        "/event/b",
        "/event/a#top",
        "/event/a",
        "/event/bare",
        "/gone",
        "?page=2",
        "mailto:x",
    )
    fight_hrefs = (
        "/fight/1",
        "../fight/2",
        "/fight/short",
        "/fight/cut",
        "/event/b",
        "/other",
        "/go/1",
    )
    pages = [
        ("/events?page=1", make_listing_page("/event/old"), 0),
        ("/events?page=1", make_listing_page(*event_hrefs), 900),
        ("/events?page=2", make_listing_page("c", head='<base href="/event/">'), 0),
        (
            "/event/old",
            make_event_page("/fight/old", "/fight/1", location="Old Town"),
            0,
        ),
        (
            "/event/a",
            make_event_page(
                *fight_hrefs, "", drawn=("/fight/1#x", "/fight/3", "/fight/none")
            ),
            0,
        ),
        (
            "/event/b",
            make_event_page("/fight/1", "/fight/3", date="TBD", location=""),
            0,
        ),
        ("/event/bare", make_event_page("/fight/lost", location=None), 0),
        ("/event/c", make_event_page("HTTP://RING.example/fight/4?b=1&amp;a=2"), 0),
        ("/fight/1#totals", make_fight_page(details=scores), 0),
        ("/fight/2", make_fight_page("First", details=scores), 5),
        ("/fight/2", make_fight_page("Tied, but with the greater id"), 5),
        ("/fight/2", make_fight_page("Late and older"), 1),
        ("/fight/3", make_fight_page("Ann<!-- x --> Alder", referee=""), 0),
        (
            "/fight/4?a=2&b=1",
            make_fight_page("&nbsp;Zoë &amp; Co", "<span>N/A</span>"),
            0,
        ),
        ("/fight/old", make_fight_page(details=split_decision), 0),
        ("/fight/lost", make_fight_page(), 0),
        ("/fight/short", make_fight_page(cells=5), 0),
        ("/fight/cut", make_fight_page(details=scores), 0),
        ("/fight/cut", make_fight_page()[:400], 900),
        ("/fight/empty", "", 0),
        ("/other", make_fight_page(), 0),
        *(
            ("/polled", html, hour)
            for hour, html in enumerate(["a", "a", "b", None, "b", "a"])
        ),
    ]
    redirects = {f"/go/{n}": str(n + 1) for n in range(1, 23)}
    redirects |= {
        "/go/23": "/fight/1",
        "/loop": "/loop",
        "/to/none": "/none",
        "/to/bad": "/bad",
    }
    rows = [make_fetch(0, *page) for page in pages]
    rows += [
        make_fetch(0, path, None, status=302, redirect_to=target)
        for path, target in redirects.items()
    ]
    rows += [
        make_fetch(0, "/bad", None, status=301, redirect_to="mailto:x"),
        make_fetch(0, "/fight/1", make_fight_page("Error page"), 9, status=503),
        make_fetch(0, "/slow", None, 0, status=500),
        make_fetch(0, "/slow", None, 1, status=None),
        make_fetch(0, "/gap", "x", fetched_at=datetime(2011, 12, 30, 3, 30, 0, 123456)),
        make_fetch(0, "", make_fight_page(), url="not an address"),
    ]
    rows = [row | {"fetch_id": _FIRST_ID + n} for n, row in enumerate(rows)]
    return rows + rows[1:10]


def make_edge_case_fights() -> list[dict]:
    """Build raw fight records with edge-case values, duplicates and conflicting versions."""
    overrides = [
        {
            "date": " DECEMBER 30, 2011\n",
            "round": "+3.0",
            "time": "5:00",
            "kd_1": "9" * 20,
        },
        {
            "date": "February 30, 2024",
            "round": "0",
            "ctrl_1": "-1:30",
            "ctrl_2": " 2 : 03 ",
        },
        {
            "date": "Mar 2, 2024",
            "time": "5:01",
            "ctrl_1": "1:02:03",
            "sig_head_1": "7 of",
        },
        {
            "date": "2024-03-02",
            "time_format": "No Time Limit",
            "round": "1",
            "time": "31:00",
        },
        {"time_format": None, "location": None, "method": None, "referee": " N/A "},
        {
            "name_1": "Bo Birch",
            "name_2": "Ann Alder",
            "sig_str_1": "9 of 2",
            "location": "Nowhere",
        },
        {"name_1": "ANN ALDER", "win_loss_1": None, "location": "Town,"},
        {
            "name_1": "Ánn Alder",
            "name_2": "o Birch",
            "win_loss_1": "D",
            "win_loss_2": "D",
        },
        {
            "name_1": "Ann Alder🥊",
            "details": 'a, "b"\r\nc\\',
            "sig_str_2": "1 of " + "9" * 20,
        },
        {"name_1": "Bo Birch", "win_loss_2": "W"},
        {"name_2": None, "sig_leg_1": "-2"},
    ]
    rows = [make_fight(f"odd/{n}", **values) for n, values in enumerate(overrides)]
    rows += [
        make_fight("odd/same", referee=referee)
        for referee in (None, "", "Unknown", "NaN")
    ]
    rows += [make_fight("odd/padded"), make_fight(" odd/padded\t", details="Punch ")]
    rows += [
        make_fight("odd/shifted", stage_name_1=None, stage_name_2="x"),
        make_fight("odd/shifted", stage_name_1="x", stage_name_2=None),
    ]
    return [
        *rows,
        make_fight("N/A"),
        dict.fromkeys(RAW_FIGHT_COLUMNS) | {"fight_link": "odd/empty"},
    ]


def make_edge_case_csv_files() -> list[str]:
    """Build CSV file contents with inconsistent headers and malformed records."""
    columns = RAW_FIGHT_COLUMNS
    edge_case = make_fight(
        "csv/2", details='one, "two"\nthree\r\n\\', referee="N/A", stage_name_1=" x "
    )
    return [
        make_csv_text(columns, make_fight("csv/1"), edge_case, make_fight("csv/1")),
        "\N{BOM}"
        + make_csv_text(
            [f" {c.upper()}" for c in columns[::-1]], edge_case, line_end="\r\n"
        ),
        "\n\r\n"
        + make_csv_text([*columns, "Extra  One", ""], make_fight("csv/3"))
        + "\n\ncsv/4,short",
        make_csv_text(columns)
        + "," * 29
        + '\ncsv/5,5\'11" tall\n"csv/6","never closed\ncsv/7,x\n',
        make_csv_text(columns[:21], make_fight("csv/8")),
        make_csv_text([*columns, "Kd 1"], make_fight("csv/9")),
        'a,b,c,d,e\n1,1e3,inf,,"9223372036854775808"\n -2 ,NA,3,"",1\n',
        make_csv_text(columns),
        '"never closed\n1',
        "\n",
        "",
    ]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build the edge-case rows to append to each input table, keyed by table name."""
    hrefs = (
        None,
        "",
        " ../x/./y ",
        "?",
        "#",
        "//Other.example",
        "/fight/1",
        "/slow",
        "ftp://x/",
    )
    updates = [
        (5, "odd/0", {"referee": None}),
        (5, "odd/0", {"referee": "Ref Two", "win_loss_1": "NC", "win_loss_2": "NC"}),
        (1, "odd/0 ", {"name_1": "Only In An Old Version"}),
        (900, "odd/shifted", {}),
        (2, "null", {}),
    ]
    updates = [
        update(_FIRST_ID + n, hours, link, **values)
        for n, (hours, link, values) in enumerate(updates)
    ]
    articles = [
        '<base href="../x/"><NAV><ul><li><a href=a>1<li><a HREF="b&amp;c">2<!---->3<li><a></ul>',
        "<title>&lt;T</title><article><p>a<b>b<p>c<br>d</article><div class='x ad'>e</div><div cl",
        '<script>"<nav><ul><li><a href=x>"</script><div class="Ad">no</div>',
        None,
    ]
    return {
        "crawl_starts": [
            start(_FIRST_ID, 3),
            start(_FIRST_ID + 1, None),
            start(_FIRST_ID + 2, -1),
            start(_FIRST_ID + 3, 2, "100%d {p}{p}"),
            start(_FIRST_ID + 4, 2, None),
        ],
        "fetched_pages": make_edge_case_fetches(),
        "found_links": 2
        * [make_link(_FIRST_ID + n, href) for n, href in enumerate(hrefs)]
        + [
            make_link(2 * _FIRST_ID + n, href, None)
            for n, href in enumerate((*hrefs, f"{SITE_URL}/slow"))
        ],
        "raw_fights": make_edge_case_fights(),
        "backfill_fights": [
            *(
                make_fight(link, date="May 1, 2005")
                for link in ("odd/0", "odd/shifted", "old/2", "old/1")
            ),
            *(make_fight("old/3", kd_1=count) for count in "01"),
            make_fight("old/4", name_1="Bo Birch", name_2="Ann Alder"),
        ],
        "raw_event_links": [
            {"event_link": text}
            for text in (
                None,
                "",
                " ",
                "N/A",
                ' a,"b"\n',
                "/event/b",
                f"{SITE_URL.upper()}/event/a",
            )
        ],
        "fight_updates": updates + updates[:2],
        "csv_files": [
            {"file_id": _FIRST_ID + n, "file_path": "odd.csv", "content": content}
            for n, content in enumerate(make_edge_case_csv_files())
        ],
        "pages": [
            {
                "page_id": _FIRST_ID + n,
                "url": None if n == 1 else f"{SITE_URL}/a/b",
                "html": html,
            }
            for n, html in enumerate(articles)
        ],
    }
