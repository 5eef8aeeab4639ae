"""Connected components against a brute-force union-find."""

import random

from lakeload.operators import graph


def brute(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups.values():
        members = list(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comp.values() for n in c}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(200))
    rows = []
    for n in nodes:
        key = rng.choice([None, None, f"k{rng.randrange(60)}"])
        rows.append((n, key))
    # A chain that needs several propagation rounds.
    rows += [(i, f"chain{i // 2}") for i in range(100, 120)]
    rows += [(i, f"chain{(i + 1) // 2}") for i in range(100, 120)]
    df = spark.createDataFrame(rows, "node long, key string")
    edges = graph.star_edges(df, "node", "key")
    got = {r["node"]: r["component"] for r in
           graph.connected_components(df.select("node").distinct(), edges, "node").collect()}
    groups = {}
    for n, k in rows:
        if k is not None:
            groups.setdefault(k, set()).add(n)
    assert got == brute(nodes, groups)


def _imdb_norm(v):
    import re
    if v is None:
        return None
    s = v.strip().lower()
    if re.fullmatch(r"[0-9]{7,8}", s):
        s = "tt" + s
    return s if re.fullmatch(r"tt[0-9]{7,8}", s) else None


def test_movie_link_components_match_union_find(spark, data_dir):
    from lakeload.plans import identity
    links = spark.read.parquet(f"{data_dir}/movie_links.parquet").collect()
    groups = {}
    for r in links:
        n = _imdb_norm(r["imdb_id"])
        if n is not None:
            groups.setdefault(("i", n), set()).add(r["movie_id"])
        if r["tmdb_id"] is not None:
            groups.setdefault(("t", r["tmdb_id"]), set()).add(r["movie_id"])
    want = brute([r["movie_id"] for r in links], groups)
    got = {r["movie_id"]: r["component_id"] for r in identity.movie_link_components(spark, data_dir).collect()}
    assert got == want


def test_viewer_clusters_match_union_find(spark, data_dir):
    import unicodedata
    from lakeload.plans import identity
    viewers = spark.read.parquet(f"{data_dir}/viewers.parquet").collect()
    groups = {}
    for r in viewers:
        e = (r["email"] or "").strip(" ").lower()
        if e:
            groups.setdefault(("e", e), set()).add(r["viewer_id"])
        name, country = r["display_name"], r["country"]
        if name is not None and country is not None:
            key = (unicodedata.normalize("NFC", name.strip(" ")).lower(), country.strip(" ").upper())
            groups.setdefault(("p", key), set()).add(r["viewer_id"])
    want = brute([r["viewer_id"] for r in viewers], groups)
    out = identity.viewer_identity_clusters(spark, data_dir).collect()
    got = {r["viewer_id"]: r["cluster_id"] for r in out}
    assert got == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster_id"]] for r in out)
