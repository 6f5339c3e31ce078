"""Spark's fact derivation equals a plain-Python version of the rules on generated logs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rallylytics.operators.current_log import current_log
from rallylytics.operators.facts import FACT_COLUMNS, derive_facts

SKILLS = [None, "Serve", "Reception", "Set", "Attack", "Block", "Dig", "Freeball"]
GRADES = [None, "#", "+", "!", "-", "/", "="]
# Made-up raw names with odd spacing and case, and one alias target.
NAMES = [None, "anna  MARIN", " mila de-vries ", "JOY o'kafor", "Vera Bene"]
ALIASES = [("Vera Bene", "Vera Benez")]
TEAMS = [("t1", "Harbor"), ("t2", "Summit")]

record = st.fixed_dictionaries(
    {
        "line_no": st.integers(1, 25),
        "revision": st.integers(1, 2),
        "point": st.sampled_from([None, False, False, True]),
        "skill": st.sampled_from(SKILLS),
        "side": st.sampled_from([None, 0, 1]),
        "player_name": st.sampled_from(NAMES),
        "evaluation_code": st.sampled_from(GRADES),
        "set_code": st.sampled_from([None, "K1", "K7"]),
        "home_team_score": st.sampled_from([None, 5, 21, 22, 24]),
        "visiting_team_score": st.sampled_from([None, 3, 20, 22, 25]),
        "home_setter_position": st.sampled_from([None, 1, 4]),
        "visiting_setter_position": st.sampled_from([None, 2, 6]),
        "serving": st.sampled_from([None, 0, 1]),
        "winner": st.sampled_from([None, 0, 1]),
    }
)
logs = st.lists(st.tuples(st.sampled_from(["M1", "M2"]), record), min_size=1, max_size=60)


def _rows(log):
    rows = []
    for record_id, (match_id, r) in enumerate(log):
        team = TEAMS[r["side"]] if r["side"] is not None else (None, None)
        rows.append(
            {
                "record_id": record_id, "match_id": match_id, "line_no": r["line_no"],
                "revision": r["revision"], "point": r["point"], "set_number": 1,
                "team_id": team[0], "team": team[1], "player_name": r["player_name"],
                "skill": r["skill"], "evaluation_code": r["evaluation_code"],
                "attack_code": "X5" if r["skill"] == "Attack" else None, "set_code": r["set_code"],
                "skill_subtype": None, "num_players_numeric": None,
                "home_team_score": r["home_team_score"], "visiting_team_score": r["visiting_team_score"],
                "home_setter_position": r["home_setter_position"],
                "visiting_setter_position": r["visiting_setter_position"],
                "home_team": "Harbor", "visiting_team": "Summit", "home_team_id": "t1", "visiting_team_id": "t2",
                "serving_team": TEAMS[r["serving"]][1] if r["serving"] is not None else None,
                "point_won_by": TEAMS[r["winner"]][1] if r["winner"] is not None else None,
            }
        )
    return rows


def _and(a, b):
    if a is False or b is False:
        return False
    return None if a is None or b is None else True


def _or(a, b):
    if a is True or b is True:
        return True
    return None if a is None or b is None else False


def _eq(a, b):
    return None if a is None or b is None else a == b


def _name(raw):
    if raw is None:
        return None
    words = " ".join(p for p in raw.strip(" ").split(" ") if p != "").split(" ")
    title = " ".join("-".join(p[:1].upper() + p[1:].lower() for p in w.split("-")) for w in words)
    return dict(ALIASES).get(title, title)


def brute_force_facts(rows):
    latest = {}
    for r in rows:
        key = (r["match_id"], r["line_no"])
        if key not in latest or (r["revision"], r["record_id"]) > (latest[key]["revision"], latest[key]["record_id"]):
            latest[key] = r
    facts = []
    for match in sorted({k[0] for k in latest}):
        log = [latest[k] for k in sorted(k for k in latest if k[0] == match)]
        skills = ["Point" if r["point"] else r["skill"] for r in log]
        for i, r in enumerate(log):
            skill = skills[i]
            if r["team"] is None or skill is None:
                continue
            own = _eq(r["team_id"], r["home_team_id"])

            def pick(if_own, if_other, own=own):
                return if_own if own is True else (if_other if own is False else None)

            h, v = r["home_team_score"], r["visiting_team_score"]
            at_home = _eq(r["home_team"], r["serving_team"])
            reception = r["visiting_team"] if at_home is True else (r["home_team"] if at_home is False else None)
            diff = pick(None if h is None or v is None else h - v, None if h is None or v is None else v - h)
            crunch = _or(_and(None if diff is None else diff <= 3, None if h is None else h > 21),
                         None if v is None else v > 21)
            facts.append((
                r["match_id"], r["line_no"], _name(r["player_name"]), skill,
                log[i - 1]["set_code"] if skill == "Attack" and i >= 1 else None,
                "attack" if skill == "Attack" and i >= 2 and skills[i - 2] == "Reception" else None,
                pick(r["home_setter_position"], r["visiting_setter_position"]),
                pick(r["visiting_team"], r["home_team"]), reception,
                _eq(r["serving_team"], r["point_won_by"]), _eq(reception, r["point_won_by"]), diff, crunch,
            ))
    return sorted(facts, key=repr)


CHECKED = ["match_id", "line_no", "player_name", "skill", "atk_set_call", "fbso", "team_rotation",
           "opponent", "reception_team", "bp", "so", "score_diff", "crunch_zone"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=logs)
def test_facts_equal_brute_force(spark, log):
    rows = _rows(log)
    schema = (
        "record_id long, match_id string, line_no int, revision int, point boolean, set_number int, "
        "team_id string, team string, player_name string, skill string, evaluation_code string, "
        "attack_code string, set_code string, skill_subtype string, num_players_numeric int, "
        "home_team_score int, visiting_team_score int, home_setter_position int, "
        "visiting_setter_position int, home_team string, visiting_team string, home_team_id string, "
        "visiting_team_id string, serving_team string, point_won_by string"
    )
    columns = [c.split(" ")[0] for c in schema.split(", ")]
    frame = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)
    aliases = spark.createDataFrame(ALIASES, "alias string, player_name string")
    facts = derive_facts(current_log(frame), aliases, "match_id")
    assert list(facts.columns) == list(FACT_COLUMNS)
    got = sorted((tuple(r) for r in facts.select(*CHECKED).collect()), key=repr)
    assert got == brute_force_facts(rows)
