"""Plain-Python reference implementations used to check the distributed traversals."""

from collections import defaultdict, deque


def bfs_dist(adj, sources):
    dist = {s: 0 for s in sources}
    q = deque(sources)
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def adjacency(edges):
    adj = defaultdict(set)
    for s, o in edges:
        adj[s].add(o)
    return adj


def all_shortest_paths(labelled, source, target, max_hops=None):
    """Every shortest path as 'n -> p -> n ...' over distinct (s, p, o) edges."""
    if source == target:
        return 0, [source]
    adj = defaultdict(set)
    for s, p, o in labelled:
        adj[s].add((p, o))
    dist = bfs_dist({u: {o for _, o in vs} for u, vs in adj.items()}, [source])
    if target not in dist or (max_hops is not None and dist[target] > max_hops):
        return None, []
    d = dist[target]
    out = []

    def walk(node, acc, depth):
        if depth == d:
            if node == target:
                out.append(" -> ".join(acc))
            return
        for p, o in sorted(adj.get(node, ())):
            if dist.get(o) == depth + 1:
                walk(o, acc + [p, o], depth + 1)

    walk(source, [source], 0)
    return d, out


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(ns) for ns in groups.values() for n in ns}


def resolve(edges):
    succ = defaultdict(set)
    for s, o in edges:
        succ[s].add(o)
    out = {}
    for start in succ:
        node, hops, seen = start, 0, {start}
        result = (None, None)
        while True:
            nxt = succ.get(node)
            if not nxt:
                result = (node, hops)
                break
            if len(nxt) > 1:
                break
            node = next(iter(nxt))
            hops += 1
            if node in seen:
                break
            seen.add(node)
        out[start] = result
    return out
