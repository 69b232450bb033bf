"""Operators on pages and embeddings: exact round trips, brute force and held-out accuracy on rows the tests build."""

import base64
import hashlib
import os
import subprocess
import sys
import tracemalloc
import zlib

import numpy as np
from pyspark import cloudpickle

from tickflow.llm import blocks, common, lattice, urls, warc

PAGES = "page_id long, url string, html string, row string"


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "a\r\nb", "same", "x"), (2, None, "same", "x"), (3, "c", None, "x"), (4, "d", "", "x"), (5, "é", "é\r\n\r\nWARC/1.1\r\n", "x"),
            (None, "n", "same", "x"), (7, "t", "twice", "x"), (7, "t", "twice", "x")] + [(k, f"u{k}", f"page {k}" * 50, "x") for k in range(10, 90)]
    folder = str(tmp_path / "archives")
    manifest = warc.write(spark.createDataFrame(rows, PAGES), folder, file_bytes=1500, shard_unit=100)
    assert manifest.count() > 3
    last = {}
    for page, _, html, _ in rows:
        last[html or ""] = max(last.get(html or "", -1), page or -1)
    want = []
    for page, _, html, _ in rows:
        data = (html or "").encode()
        response = page is None or page == last[html or ""]
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if response else "revisit",
                     None if response else last[html or ""], data if response else None))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
             for r in warc.read(manifest, folder).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert warc.read(warc.write(spark.createDataFrame([], PAGES), folder + "-none"), folder + "-none").isEmpty()


def test_main_text_of_pages(spark):
    # Invented pages in two styles of markup.
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Big &amp;  title</h1><p><b>First   part is here.<br><p>Second one.</p>"
            "</article><aside><p>Other stories to read next.</p></aside><footer>&copy; someone</footer>")
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (1, "u", page, "x")]
    found = sorted((r.page_id, r.text) for r in blocks.main_text(spark.createDataFrame(rows, PAGES)).collect())
    text = "Big & title\nFirst part is here.\nSecond one."
    assert found == [(1, text), (1, text), (2, ""), (3, "")]


def test_head_without_end_tag_and_formulas():
    # Invented pages.
    texts = lambda html: [text for _, text, _ in blocks.leaf_blocks(html)]
    head = "<html><head>\n<meta charset=utf-8><title>T</title><style>p {}</style>\n"
    for start in ("<body>", "</head><body>", "", "<noscript>no<body>"):
        assert texts(f"{head}{start}<p>One.<p>Two.") == ["One.", "Two."]
    assert texts(head + "Plain text.") == ["Plain text."]
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mspace/><mn>2</mn></mrow><annotation>a=2</annotation></semantics></math>"
    assert texts(f"<p>Let {formula} hold.</p><p>Next.</p>") == ["Let a=2 hold.", "Next."]


def kept_text(html):
    found = blocks.leaf_blocks(html)
    return [text for (_, text, _), y in zip(found, blocks.labelled(blocks.trained(), [found])[0]) if y]


def test_page_wide_forms_and_table_layouts():
    # Invented pages.
    article = ["A title of the story", *(f"Sentence number {k} tells what went on in the town that day, and why it did." for k in range(6))]
    inner = f"<h1>{article[0]}</h1>" + "".join(f"<p>{x}</p>" for x in article[1:])
    menu = "<ul>" + "".join(f"<li><a href=/{k}>Menu {k}</a></li>" for k in range(6)) + "</ul>"
    assert kept_text(f"<body><form id=aspnetForm><nav>{menu}</nav><div class=content>{inner}</div><div class=footer><p>Some rights.</p></div></form>") == article
    assert kept_text(f"<body><form><div class=menu>{menu}</div><article>{inner}</article></form>") == article
    assert kept_text(f"<body><table><tr><td>{menu}</td><td>{inner}</td></tr></table>") == article


def test_deep_and_long_pages_stay_small():
    # Invented pages: unclosed elements, one within the other, and a table of many cells.
    deep = blocks.leaf_blocks("<div class=x>word" * 50_000 + "<p>last")
    assert len(deep) == 50_001 and len({path for path, *_ in deep}) == 2
    cells, model = blocks.leaf_blocks("<table>" + "<tr><td>cell" * 40_000), blocks.trained()
    tracemalloc.start()
    labels = blocks.labelled(model, [cells])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(labels) == 40_000 and peak < 100e6


def test_long_pages_are_read_as_a_whole(monkeypatch):
    random, model = np.random.default_rng(3), blocks.trained()
    pages = [[b for b, _ in blocks.generated_page(random)] for _ in range(20)]
    whole = blocks.labelled(model, pages)
    monkeypatch.setattr(blocks, "STRETCH", 5)
    assert all((a == b).all() for a, b in zip(whole, blocks.labelled(model, pages)))


def test_task_functions_need_no_installed_package(tmp_path):
    parse, label, model = blocks.leaf_blocks, blocks.labelled, blocks.Lstm()

    def task():
        return len(label(model, [parse("<body><article><p>One.<p>Two.</article>")])[0])

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    path = tmp_path / "task"
    path.write_bytes(cloudpickle.dumps(task))
    code = f"import pickle, sys; print(pickle.load(open({str(path)!r}, 'rb'))(), 'tickflow' in sys.modules)"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120)
    assert run.stdout.split() == ["2", "False"], run.stderr


def test_all_words_describe_a_block():
    words = [f"w{k}" for k in range(100)]
    found = blocks.features([(0, " ".join(words), 0)])[0, blocks.PATH:blocks.PATH + blocks.WORDS]
    assert np.allclose(found, np.bincount([zlib.crc32(w.encode()) % blocks.WORDS for w in words], minlength=blocks.WORDS) / 100)


def test_block_labels_on_held_out_pages():
    random = np.random.default_rng(123)
    pages = [blocks.generated_page(random) for _ in range(200)]
    labels = np.concatenate(blocks.labelled(blocks.trained(), [[b for b, _ in p] for p in pages]))
    assert (labels == np.concatenate([[y for _, y in p] for p in pages])).mean() > 0.97


def test_gradients_equal_differences():
    random, model = np.random.default_rng(5), blocks.Lstm(1)
    x, mask = blocks.padded([random.normal(size=(n, blocks.WIDTH)).astype("f4") for n in (2, 5)])
    truth = (random.random(mask.shape) < 0.5).astype("f4")
    loss = lambda: float((np.logaddexp(0, (s := model.scores(x, mask)[0].astype("f8"))) - truth * s)[mask > 0].mean())
    for name, grad in model.gradients(x, mask, truth).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        model.weights[name][at] += 0.01
        up = loss()
        model.weights[name][at] -= 0.02
        assert abs((up - loss()) / 0.02 - grad[at]) < 0.02 * abs(grad[at]) + 1e-4
        model.weights[name][at] += 0.01


def test_url_rules_and_models(spark):
    cases = {"http://a.com/x": "com/", "http://a.com": None, "q://WWW.example.COM/en/a?b#c": "www.example.com/en/",
             "http://m.example.com/en/1": "example.com/en/", "http://badexample.com/en/1": "com/", "http://x.net/fr/1": "net/fr/",
             "http://x.net/de/1": None, "no address": None, None: None, "": None}
    rows = [(k, u, None, "x") for k, u in enumerate(cases)]
    found = {r["row"].url: r for r in urls.judge(spark.createDataFrame(rows, PAGES)).collect()}
    assert {u: r.rule for u, r in found.items()} == cases
    assert all(r.verdict == urls.RULES[r.rule] for r in found.values() if r.rule)
    assert (found["q://WWW.example.COM/en/a?b#c"].host, found["q://WWW.example.COM/en/a?b#c"].path) == ("www.example.com", "/en/a")
    assert urls.judge(spark.createDataFrame([], PAGES)).isEmpty()


def test_url_models_tell_unseen_hosts_apart(spark):
    teach = [(f"http://garden{k}.com/flowers/{k}", "a") for k in range(200)] + [(f"http://casino{k}.net/fr/win/{k}", "b") for k in range(200)]
    new = [(f"http://garden{k}.org/flowers/{k}", "allow") for k in range(20)] + [(f"http://casino{k}.org/win/{k}", "block") for k in range(20)]
    found = urls.judge(spark.createDataFrame([(0, u, None, v) for u, v in teach + new], PAGES)).where("rule is null").collect()
    assert len(found) == 40 and np.mean([r.verdict == r["row"].row for r in found]) >= 0.95


def test_lattice_points_are_nearest():
    x = np.random.default_rng(2).normal(size=(200, 8)) * 2
    points = lattice.nearest_points(x, 3) / 2
    assert ((points % 1 == 0).all(axis=2) | (points % 1 == 0.5).all(axis=2)).all() and (points.sum(axis=2) % 2 == 0).all()
    far = ((x[:, None] - points) ** 2).sum(axis=2)
    around = ((x[:, None] - points[:, :1] - lattice.minimal_vectors()) ** 2).sum(axis=2)
    assert (far[:, 0] <= around.min(axis=1) + 1e-9).all() and np.allclose(far[:, 1], around.min(axis=1))


def test_finer_cells_keep_their_size_and_find_planted_links():
    random = np.random.default_rng(7)
    x, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in random.normal(size=(2, 2000, 64)))
    other -= (x * other).sum(axis=1, keepdims=True) * x
    near = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    compared = []
    for vectors in (2_000, 20_000, 200_000, 2_000_000):
        tables, scale = lattice.fineness(vectors)
        a, b = (lattice.cell_keys(v, tables, scale=scale) for v in (x, near))
        assert np.mean([len(np.intersect1d(p, q)) > 0 for p, q in zip(a, b)]) > 0.99
        sizes = np.unique(a, return_counts=True)[1]
        compared.append((sizes * (sizes - 1)).sum() / len(x) ** 2 * vectors / tables)
    assert max(compared) < 2.5, compared  # vectors met in each table


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 8)
    random = np.random.default_rng(4)
    x = random.normal(size=(6, 16))[np.arange(120) % 6] + random.normal(size=(120, 16)) * np.repeat([0.05, 0.12, 1], 40)[:, None]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(x)] + [(200, x[0].tolist(), 0), (201, (2 * x[0]).tolist(), 0)]
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([y for *_, y in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [], 0), (304, x[0].tolist(), None), (305, [None, 1.0], 0)]
    groups = common.Groups()
    for a, b in zip(*np.nonzero(near)):
        groups.link(rows[a][0], rows[b][0])
    found = {r.vec_id: r for r in lattice.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert {i: found[i].n_links for i, *_ in rows} == {rows[k][0]: int(near[k].sum()) for k in range(len(rows))}
    assert {i: (found[i].component_id, found[i].kept) for i, *_ in rows} == {i: (groups.root(i), groups.root(i) == i) for i, *_ in rows}
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in odd)
