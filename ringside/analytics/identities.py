"""Fighter entity resolution. Sources provide only names, which may be misspelt or ambiguous."""

from pyspark.sql import DataFrame

from ringside.analytics.bouts import opponent_value, fighter_value
from ringside.functions.text import single_line
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.graphs import resolve_chains
from ringside.operators.skew import find_hot_keys, salted_join
from ringside.operators.spelling import one_edit_pairs
from ringside.workspace import materialize

# Two spellings can be merged only if their career date ranges are at most this far apart.
MAX_CAREER_GAP_DAYS = 4 * 365
# A spelling seen on at most this many dates can be treated as a typo without further evidence.
MAX_TYPO_DATES = 2
# A nickname seen on fewer dates may be a data error, so it does not identify a separate fighter.
MIN_NICKNAME_DATES = 2

_MENTION_ID = "left(sha2(fight_link || ' ' || side, 256), 24)"


def fighter_name_variants(bouts: DataFrame) -> DataFrame:
    """Find name pairs that match case-insensitively (``distance`` 0) or are one edit apart (1)."""
    names = derive(
        aggregate_by(bouts, ["fighter"], bouts="count(*)"), spelling="lower(fighter)"
    )
    names = materialize(names, "names")
    spellings = aggregate_by(names, ["spelling"], n_names="count(*)")
    pairs = derive(one_edit_pairs(spellings, "spelling"), distance="1").union(
        spellings.filter("n_names > 1").selectExpr("spelling", "spelling", "0")
    )
    for side in ("a", "b"):
        side_names = names.selectExpr(
            f"spelling AS {side}", f"struct(fighter, bouts) AS {side}_name"
        )
        pairs = salted_join(side_names, pairs, side)
    ordered_pairs = pairs.filter("distance = 1 OR a_name < b_name").selectExpr(
        "least(a_name, b_name) AS a", "greatest(a_name, b_name) AS b", "distance"
    )
    return ordered_pairs.selectExpr(
        "a.fighter AS name_a",
        "b.fighter AS name_b",
        "distance",
        "a.bouts AS bouts_a",
        "b.bouts AS bouts_b",
    )


def resolve_fighter_identities(
    fights: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Assign a ``fighter_id`` and canonical ``fighter_name`` to each named side of a fight.

    Misspelt names are corrected first, then fighters who share a name are disambiguated. Ids are
    derived from each fighter's earliest fight, so they stay stable as later fights are added.
    Pass a previous result as ``known`` to preserve ids when older fights are backfilled.
    """
    mentions = derive(fights, side="explode(array(1, 2))").selectExpr(
        "fight_link",
        "side",
        "date",
        f"{fighter_value('name_{}')} AS name",
        f"lower({single_line(fighter_value('name_{}'))}) AS spelling",
        f"lower({single_line(fighter_value('stage_name_{}'))}) AS nickname",
        f"lower({single_line(opponent_value('name_{}'))}) AS opponent",
    )
    mentions = materialize(mentions.filter("name IS NOT NULL"), "mentions")
    corrected = salted_join(
        mentions, _find_spelling_corrections(mentions), "spelling", "left"
    )
    corrected = derive(corrected, spelling="coalesce(correction, spelling)").drop(
        "correction"
    )
    mentions = materialize(
        _disambiguate_namesakes(materialize(corrected, "mentions")), "mentions"
    )

    name_stats = aggregate_by(
        mentions,
        ["person", "name"],
        n="count(*)",
        debut=f"min(struct(date IS NULL, date, fight_link, side, {_MENTION_ID} AS id))",
    )
    identities = aggregate_by(
        name_stats,
        ["person"],
        fighter_id="min(debut).id",
        fighter_name="max(struct(n, name)).name",
    )
    if known is not None:
        identities = identities.join(
            _match_existing_ids(mentions, known), "person", "left"
        )
        identities = derive(identities, fighter_id="coalesce(inherited, fighter_id)")
    return salted_join(mentions, identities, "person").select(
        "fight_link", "side", "name", "fighter_id", "fighter_name"
    )


def _find_spelling_corrections(mentions: DataFrame) -> DataFrame:
    """Map each misspelt ``spelling`` to its ``correction``.

    A spelling maps to a more frequent one at edit distance 1 if their nicknames do not conflict,
    their careers are close in time and they never fought each other. They must also share a
    nickname or an opponent, unless the less frequent spelling is rare. Each spelling gets at most
    one correction, so a typo can never merge two fighters.
    """
    nickname_stats = aggregate_by(
        mentions,
        ["spelling", "nickname"],
        n="count(DISTINCT date)",
        since="min(date)",
        until="max(date)",
    )
    profiles = aggregate_by(
        nickname_stats,
        ["spelling"],
        profile="""struct(
            sum(n) AS dates,
            spelling,
            max(nvl2(nickname, struct(n, nickname), NULL)).nickname AS nickname,
            min(since) AS since,
            max(until) AS until)""",
    )
    profiles = materialize(profiles, "profiles")

    pairs = one_edit_pairs(profiles, "spelling")
    for side in ("a", "b"):
        pairs = pairs.join(profiles.toDF(side, f"{side}_profile"), side)
    gap = "greatest(datediff(weak.since, strong.until), datediff(strong.since, weak.until), 0)"
    pairs = pairs.selectExpr(
        "least(a_profile, b_profile) AS weak",
        "greatest(a_profile, b_profile) AS strong",
    ).filter(
        f"(weak.nickname != strong.nickname) IS NOT TRUE AND {gap} <= {MAX_CAREER_GAP_DAYS}"
    )
    pairs = pairs.selectExpr(
        "weak.spelling AS src",
        "strong.spelling AS dst",
        "(weak.nickname = strong.nickname) IS TRUE AS same_nickname",
        f"weak.dates <= {MAX_TYPO_DATES} AS rare",
        "strong.dates",
    )
    pairs = materialize(pairs, "candidates")

    spellings = pairs.selectExpr("explode(array(src, dst)) AS spelling").distinct()
    opponents = mentions.filter("opponent IS NOT NULL").select("spelling", "opponent")
    opponents = salted_join(
        opponents, materialize(spellings, "spellings"), "spelling", "left_semi"
    )
    opponents = materialize(opponents.distinct(), "opponents")
    src_opponents = salted_join(
        opponents.toDF("src", "opponent"), pairs.select("src", "dst"), "src"
    )
    dst_opponents = derive(opponents.toDF("dst", "opponent"), by_both="true")
    opponent_overlap = aggregate_by(
        src_opponents.join(dst_opponents, ["dst", "opponent"], "left"),
        ["src", "dst"],
        shared="count(by_both)",
        rivals="bool_or(opponent = dst)",
    )
    matches = pairs.join(opponent_overlap, ["src", "dst"], "left").filter(
        "rivals IS NOT TRUE AND (same_nickname OR shared > 0 OR rare)"
    )
    best_matches = aggregate_by(
        matches, ["src"], dst="max(struct(same_nickname, shared, dates, dst)).dst"
    )
    # Every edge points to a higher-ranked spelling, so the graph is acyclic.
    resolved = resolve_chains(materialize(best_matches, "corrections"))
    return resolved.selectExpr("src AS spelling", "dst AS correction")


def _disambiguate_namesakes(mentions: DataFrame) -> DataFrame:
    """Add the ``person`` key: the spelling plus one of its established nicknames, if any.

    When fighters share a name, a mention is matched by nickname, then by opponent, then by active
    year, falling back to the fighter seen on the most dates.
    """
    mentions = derive(mentions, year="year(date)")
    careers = aggregate_by(
        mentions.filter("nickname IS NOT NULL"),
        ["spelling", "nickname"],
        dates="count(DISTINCT date)",
        since="min(year)",
        until="max(year)",
    ).filter(f"dates >= {MIN_NICKNAME_DATES}")
    careers = materialize(careers, "careers")
    top_nickname = "max(struct(dates, nickname)).nickname"
    defaults = aggregate_by(
        careers, ["spelling"], usual=top_nickname, is_shared="count(*) > 1"
    )
    defaults = materialize(defaults, "spellings")
    shared_names = materialize(
        defaults.filter("is_shared").drop("is_shared"), "namesakes"
    )

    # Most spellings have at most one career, so their mentions skip the disambiguation joins.
    with_defaults = salted_join(
        mentions.drop("nickname", "opponent", "year"), defaults, "spelling", "left"
    )
    ambiguous = materialize(salted_join(mentions, shared_names, "spelling"), "doubtful")
    careers = materialize(
        careers.join(shared_names, "spelling", "left_semi"), "careers"
    )
    candidates_by_column = {
        "nickname": careers,
        "opponent": salted_join(ambiguous, careers, ["spelling", "nickname"]),
        "year": derive(careers, year="explode(sequence(since, until))"),
    }
    resolved = ambiguous
    for column, candidates in candidates_by_column.items():
        keys = ["spelling", column]
        best_matches = aggregate_by(candidates, keys, **{f"by_{column}": top_nickname})
        resolved = salted_join(
            resolved, best_matches, keys, "left", find_hot_keys(ambiguous, keys)
        )
    resolved = resolved.unionByName(
        with_defaults.filter("is_shared IS NOT TRUE"), allowMissingColumns=True
    )
    person_key = f"concat_ws('\\n', spelling, coalesce({', '.join(f'by_{c}' for c in candidates_by_column)}, usual))"
    return resolved.selectExpr(
        "fight_link", "side", "date", "name", f"{person_key} AS person"
    )


def _match_existing_ids(mentions: DataFrame, known: DataFrame) -> DataFrame:
    """Match each existing id to one person: by its source mention, else by the largest overlap."""
    overlaps = aggregate_by(
        mentions.join(
            known.select("fight_link", "side", "fighter_id"), ["fight_link", "side"]
        ),
        ["fighter_id", "person"],
        claim=f"struct(bool_or({_MENTION_ID} = fighter_id), count(*), fighter_id, person)",
    )
    best_matches = aggregate_by(
        overlaps, ["fighter_id"], claim="max(claim)", person="max(claim).person"
    )
    return aggregate_by(best_matches, ["person"], inherited="max(claim).fighter_id")
