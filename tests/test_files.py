"""Text-file readers on small files written by the tests, with awkward line ends and fields."""

import pytest

from tessera.sources import files


def write(tmp_path, name, data: bytes) -> str:
    p = tmp_path / name
    p.write_bytes(data)
    return str(p)


@pytest.mark.parametrize("eol", [b"\n", b"\r\n", b"\r"])
def test_points_file_line_ends(spark, tmp_path, eol):
    body = eol.join([b"id\tx\ty", b"1\t0.5\t1.5", b"2 2.0\t3.0\textra", b"3\t-1\t4"])
    path = write(tmp_path, "points.txt", body)
    got = sorted(tuple(r) for r in files.read_points_file(spark, path).collect())
    assert got == [(1, 0.5, 1.5), (2, 2.0, 3.0), (3, -1.0, 4.0)]


def test_points_file_bad_number_raises(spark, tmp_path):
    path = write(tmp_path, "bad.txt", b"id x y\n1 0.5 abc\n")
    with pytest.raises(Exception):
        files.read_points_file(spark, path).collect()


def test_posts_file_keeps_long_ids_exact(spark, tmp_path):
    # Made-up posts for the test; the two ids collide if read through a double.
    body = (
        b'{"id": 900000000000000001, "text": "a b"}\n'
        b'{"id": "900000000000000003", "text": "c"}\n'
        b'{"id": 900000000000000001, "text": "later copy"}\n'
        b'{"id": 5, "text": \n'
    )
    got = sorted((r.tweet_id, r.text) for r in files.read_posts_file(spark, write(tmp_path, "p.json", body)).collect())
    assert got == [(900000000000000001, "a b"), (900000000000000003, "c")]


def test_seed_file(spark, tmp_path):
    path = write(tmp_path, "seeds.txt", b"30,\n10,\n20\n")
    got = [tuple(r) for r in files.read_seed_file(spark, path, 2).orderBy("cluster").collect()]
    assert got == [(1, 30), (2, 10)]
    assert len(files.read_seed_file(spark, path, 3).collect()) == 3
    with pytest.raises(Exception):
        files.read_seed_file(spark, path, 4).collect()


def test_item_matrix(spark, tmp_path):
    path = write(tmp_path, "m.txt", b"1 5 3 0 1\n2 4 0 0 1\n")
    got = sorted((r.id, list(r.features)) for r in files.read_item_matrix(spark, path).collect())
    assert got == [(1, [5.0, 3.0, 0.0, 1.0]), (2, [4.0, 0.0, 0.0, 1.0])]
    ragged = write(tmp_path, "r.txt", b"1 5 3\n2 4\n")
    with pytest.raises(Exception):
        files.read_item_matrix(spark, ragged).collect()


def test_ratings_and_catalogue_files(spark, tmp_path):
    ratings = write(tmp_path, "ratings.dat", b"1::10::5::978300760\n2::10::4\n3::11::x\n")
    got = sorted((r.user_id, r.movie_id, r.rating) for r in files.read_ratings_file(spark, ratings).collect())
    assert got == [(1, 10, 5.0), (2, 10, 4.0)]
    cat = write(
        tmp_path,
        "movies.dat",
        '10::"Quoted" Title: Part 1, The (1999)::Drama|Comedy\n11::Café (2001)::Drama\n'.encode(),
    )
    got = sorted((r.movie_id, r.title, r.genres) for r in files.read_catalogue_file(spark, cat).collect())
    assert got == [(10, '"Quoted" Title: Part 1, The (1999)', "Drama|Comedy"), (11, "Café (2001)", "Drama")]
