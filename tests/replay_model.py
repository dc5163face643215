"""A sequential model of change replay: applies changes one at a time, as a database would."""

from __future__ import annotations

FIELDS = ("loginfo", "create_timestamp")


def replay(changes, initial=None, mode="patch"):
    """``changes``: iterable of (seq, type, before, after) with dict images.

    Returns (target dict id -> row dict, list of rejected seqs).
    """
    target = {k: dict(v) for k, v in (initial or {}).items()}
    rejected = []

    def insert(seq, img):
        if img is None or img.get("id") is None:
            return
        if img["id"] in target:
            rejected.append(seq)
        else:
            target[img["id"]] = {f: img.get(f) for f in FIELDS}

    for seq, typ, before, after in sorted(changes, key=lambda c: c[0]):
        if typ in ("read", "insert"):
            insert(seq, after)
        elif typ == "delete":
            if before is not None and before.get("id") is not None:
                target.pop(before["id"], None)
        elif typ == "update":
            if after is None:
                continue
            bid = None if before is None else before.get("id")
            if bid is not None and bid != after.get("id"):
                target.pop(bid, None)
                insert(seq, after)
                continue
            key = after.get("id")
            if key is None or key not in target:
                continue
            if mode == "patch":
                for f in FIELDS:
                    v = after.get(f)
                    if v is not None and v != "":
                        target[key][f] = v
            else:
                target[key] = {f: after.get(f) for f in FIELDS}
    return target, rejected


def as_rows(target):
    return sorted((k, v["loginfo"], v["create_timestamp"]) for k, v in target.items())
