"""A small hand-made people network, written as a feed folder."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from meshwork.sources.feeds import FEED_SCHEMAS

# Made-up people and organizations for the tests.
NAMES = "1,Ann,Lee 2,Bob,Ray 3,Cy,Fox 4,Di,Orr 5,Ed,Poe 6,Di,Orr 7,Flo,Kim 8,Gus,Ng"
ORGS = "1,Acme,Tools 2,acme,Tools 3,Bolt,Power 3,Core,Chips 4,Core,Chips 5,Dune,Travel 6,Dune,Travel 9,Acme,Tools"
DISTANCE = "Acme,Bolt,10 Acme,Core,30 Core,Acme,4 Acme,Dune,10.5 Bolt,Dune,1 Acme,Ghost,1"
PROJECTS = "1,A 1,A 2,a 2,B 3,A 3,C 4,B 4,D 5,D 6,C 7,B 7,E 8,E"
INTERESTS = "1,Wine,5 1,TV,8 2,wine,9 2,TV,2 3,Wine,4 4,Wine,1 4,Wine,7 4,TV,2 5,Wine,10 6,Wine,3 9,Wine,9"
SKILLS = "1,Sales,3 1,Databases,6 1,Sales,9"
REQUESTS = [
    (101, "1", "collaborators", None),
    (102, " 1 ", "Trusted ", "Wine"),
    (103, "0001", "profile", None),
    (104, "3", "profile", None),
    (105, "9", "profile", None),
    (106, "abc", "profile", None),
    (107, "42", "profile", None),
    (108, "1", "gossip", None),
    (109, "1", "trusted", None),
    (101, "1", "collaborators", None),
]


def _rows(text: str):
    return [item.split(",") for item in text.split(" ")]


def write_network(spark: SparkSession, root: str) -> str:
    def save(name, rows):
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet"
        )

    save("members", [(int(u), f, l, i + 1) for i, (u, f, l) in enumerate(_rows(NAMES))])
    save("employment", [(int(u), o, t, i + 1) for i, (u, o, t) in enumerate(_rows(ORGS))])
    save("org_distance", [(a, b, m, i + 1) for i, (a, b, m) in enumerate(_rows(DISTANCE))])
    save("user_projects", [(int(u), p, i + 1) for i, (u, p) in enumerate(_rows(PROJECTS))])
    save("user_interests", [(int(u), x, int(v), i + 1) for i, (u, x, v) in enumerate(_rows(INTERESTS))])
    save("user_skills", [(int(u), x, int(v), i + 1) for i, (u, x, v) in enumerate(_rows(SKILLS))])
    save("acquaintances", [(1, 2, 2016), (2, 3, 2015), (3, 4, 1990), (4, 2, None), (5, 5, 2000)])
    at = datetime.datetime(2026, 3, 1, 12, 0, 0)
    save("lookups", [(r, u, k, x, at) for r, u, k, x in REQUESTS])
    return root
