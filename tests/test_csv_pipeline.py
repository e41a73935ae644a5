"""CSV files in a folder through landing, cleaning and consolidation to documents.

All rows are made up for the test; they cover a retired id with its own record and address,
a quoted line break, an empty given-name list, a nameless survivor, a short and a long
record, an impossible date, an unnamed trailing column and an opt-out under a retired id.
"""

from __future__ import annotations

import json
import os
import tempfile

from medrecon.plans import staged

FILES = {
    "patients.csv": (
        "ipp,nom_naissance,nom_usuel,prenoms,date_naissance,sexe,date_deces,date_fin_validite,\n"
        '100000001,dupont,,"[""jean-paul"",""Marie""]",01/02/1980,M,,,\n'
        '200000001,dupont old,,"[""Jean-Paul""]",1980-02-01,h,,2020-01-01,\n'
        '100000002,"Martin\nDurand",,[],1975-03-04,F,04/05/2020,,\n'
        '100000003,,,"[""léa""]"\n'
        '100000004,petit,,"[""Zoé""]",2001-02-31,2,,,,extra,fields\n'
    ),
    "adresses.csv": (
        "ipp,ligne_adresse,code_postal,ville,pays,type_adresse,date_debut,date_fin\n"
        "200000001,1 rue A,75001,paris,france,ancienne,2000-01-01,\n"
        "100000001,2  rue b,75002,Paris, France ,actuelle,2010-01-01,\n"
        "100000001,2 RUE B,75002,PARIS,FRANCE,domicile,2011-01-01,\n"
        "999000000,9 rue Z,00000,Nulle,,actuelle,,\n"
    ),
    "identifiants_ipp.csv": (
        "ipp,statut,ipp_principal,date_modification\n"
        "100000001,ACTIF,,2015-01-01\n"
        "200000001,déprécié,100000001,2015-01-01\n"
    ),
    "opposition_recherche.csv": (
        "ipp,opposition,date_recueil,_commentaire\n"
        "200000001, oui ,2020-01-01,\n"
        "100000001,non,2021-01-01,later no does not undo\n"
    ),
}


def test_csv_folder_to_documents(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    dest = tempfile.mkdtemp(prefix="layers-")
    docs = [r[0] for r in staged.run_from_csv_files(spark, folder, dest).collect()]
    again = [r[0] for r in staged.run_from_csv_files(spark, folder, dest, resume=False).collect()]
    assert sorted(docs) == sorted(again)
    by_id = {json.loads(d).get("id"): json.loads(d) for d in docs}
    assert set(by_id) == {"100000001", "100000002", "100000004"}

    p1 = by_id["100000001"]
    assert list(p1) == [
        "resourceType", "id", "text", "identifier", "active", "name", "gender", "birthDate",
        "address", "extension",
    ]
    assert p1["name"] == [{"use": "official", "family": "DUPONT", "given": ["Jean-Paul", "Marie"]}]
    assert p1["gender"] == "male" and p1["birthDate"] == "1980-02-01" and p1["active"] is True
    assert p1["address"] == [
        {"line": "2 RUE B", "postalCode": "75002", "city": "PARIS", "country": "FRANCE", "use": "home"},
        {"line": "1 RUE A", "postalCode": "75001", "city": "PARIS", "country": "FRANCE", "use": "old"},
    ]
    assert p1["extension"][0]["valueBoolean"] is True

    p2 = by_id["100000002"]
    assert p2["name"][0]["family"] == "MARTIN DURAND" and p2["name"][0]["given"] == [""]
    assert p2["active"] is False and p2["deceasedDateTime"] == "2020-05-04"
    assert "address" not in p2 and "extension" not in p2

    p4 = by_id["100000004"]
    assert "birthDate" not in p4 and p4["gender"] == "female"


def test_every_file_is_mapped_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows; the second file has other columns in another order.
    files = {
        "adresses_1.csv": "ipp,ligne_adresse,ville\n1,1 rue A,Paris\n",
        "adresses_2.csv": "\ufeff\"ville\",ipp,ligne_adresse,extra\r\n\"Ly\non\",2,\"2, rue \"\"B\"\"\",x\r\nNice\r\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    landed = staged.csv_landing_table(spark, folder, "adresses")
    # The files were read once; later steps read what was stored of them.
    assert landed.inputFiles() and not [f for f in landed.inputFiles() if folder in f]
    got = landed.collect()
    assert {(r["ipp"], r["ligne_adresse"], r["ville"]) for r in got} == {
        ("1", "1 rue A", "Paris"), ("2", '2, rue "B"', "Ly\non"), (None, None, "Nice"),
    }
    assert all(r["code_postal"] is None for r in got)
