"""CSS selectors for the fight sites' pages. Update these when the page layout changes."""

from ringside.functions.markup import FieldSelector
from ringside.functions.urls import key_path
from ringside.operators.extraction import Cell, TextField, text_field_pair

# Selectors are ordered by page type: listing, event, fight. Values that follow a label use text
# node 1, because text node 0 is the whitespace before the label.
EVENT_LINKS = FieldSelector("a.b-link.b-link_style_black", "href")

EVENT_HEADER = {
    "date": TextField("li.b-list__box-list-item:nth-child(1)", 1),
    "location": TextField("li.b-list__box-list-item:nth-child(2)", 1),
}
ALL_FIGHT_LINKS = FieldSelector("a.b-flag", "href")
WON_FIGHT_LINKS = FieldSelector("a.b-flag.b-flag_style_green", "href")

_PERSON = "div.b-fight-details__person"
_SUMMARY = "div.b-fight-details__content p:nth-child(1)"
_DETAILS = "div.b-fight-details__content p:nth-child(2)"
_TOTALS = "body > section > div > div > section:nth-child(4) > table > tbody"

RESULT = {
    "method": TextField(
        f"{_SUMMARY} > i.b-fight-details__text-item_first > i:nth-child(2)",
        required=False,
    ),
    "round": TextField(f"{_SUMMARY} > i:nth-child(2)", 1),
    "time": TextField(f"{_SUMMARY} > i:nth-child(3)", 1),
    "time_format": TextField(f"{_SUMMARY} > i:nth-child(4)", 1),
    "referee": TextField(f"{_SUMMARY} > i:nth-child(5) > span", required=False),
    "details": TextField(_DETAILS, 1),
}
FIGHTER_LINKS = f"{_PERSON} h3 > a"
PARTICIPANTS = {
    **text_field_pair("name", FIGHTER_LINKS),
    **text_field_pair("stage_name", f"{_PERSON} p.b-fight-details__person-title"),
    **text_field_pair("win_loss", f"{_PERSON} i.b-fight-details__person-status"),
}
TOTALS = {
    **text_field_pair("kd", f"{_TOTALS} td:nth-child(2) p"),
    **text_field_pair("sig_str", f"{_TOTALS} td:nth-child(3) p"),
    **text_field_pair("total_str", f"{_TOTALS} td:nth-child(5) p"),
}
TARGETS_AND_CONTROL = {
    **text_field_pair("sig_head", f"{_TOTALS} td:nth-child(6) p"),
    **text_field_pair("sig_body", f"{_TOTALS} td:nth-child(7) p"),
    **text_field_pair("sig_leg", f"{_TOTALS} td:nth-child(8) p"),
    **text_field_pair("ctrl", f"{_TOTALS} td:nth-child(9) p"),
}

ROUND_ROWS = "body > section > div > div > section:nth-child(5) > table > tbody > tr"
ROUND_CELLS = {
    "round": Cell(1),
    "sig_str_1": Cell(2, "p", 0),
    "sig_str_2": Cell(2, "p", 1),
}

SCORECARDS = f"{_DETAILS} > i.b-fight-details__text-item"

# The default fields extracted from a fight page, and the extended set required for cleaning.
FIGHT_VALUES = {**RESULT, **PARTICIPANTS, **TOTALS}
CLEANER_VALUES = {**FIGHT_VALUES, **TARGETS_AND_CONTROL}


def page_kind(key: str) -> str:
    """Return SQL that classifies a URL key by its path as listing, event, fight or other."""
    return f"""CASE
        WHEN startswith({key_path(key)}, '/fight/') THEN 'fight'
        WHEN startswith({key_path(key)}, '/event/') THEN 'event'
        WHEN {key_path(key)} = '/events' THEN 'listing'
        ELSE 'other' END"""
