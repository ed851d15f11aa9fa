from devpulse.llm import licenses

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
       "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
       "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
GNU = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU %sGeneral Public License as published by
 * the Free Software Foundation; either version %s of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful. */"""
NOTICES = {
    "licensed under the GNU General Public License, version 2": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
    "Licensed under version 3 of the GNU Affero General Public License.": "AGPL-3.0",
    GNU % ("", "2"): "GPL-2.0",
    GNU % ("Lesser ", "2.1"): "LGPL-2.1",
    "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nEveryone is permitted to copy": "GPL-2.0",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "Licensed under CC BY-ND 3.0": "CC-BY-ND-3.0",
    "Creative Commons Attribution-ShareAlike 4.0 International Public License": "CC-BY-SA-4.0",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    MIT: "MIT",
    BSD: "BSD-2-Clause",
    f"{BSD}\n\nNeither the name of the owner may be used to endorse or\npromote products": "BSD-3-Clause",
    "The GNU General Public License, version 3, is a licence.": None,
}


def test_own_notice_then_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    # Files made up for the test.
    rows = [(1, "LICENSE", mit, 0), (2, "a/b/COPYING.txt", f"x\n{apache}", 0), (3, "a/b/c/d.py", "print", 0), (4, "a/x.py", None, 0), (5, "a/b/own.py", "word " * 9000 + f"\n{mit}", 0),
            (6, None, "", 0), (7, "ab/b/y", "Licensed under\nCC BY-NC 4.0.", 0), (3, "a/b/c/d.py", "print", 0)]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, path string, text string, license int").repartition(3)).collect()
    assert sorted((r["doc_id"], r["license"], r["declared_in"]) for r in got if r["doc_id"] != 6) == [
        (1, "MIT", None), (2, "Apache-2.0", None), (3, "Apache-2.0", "a/b"), (3, "Apache-2.0", "a/b"), (4, "MIT", ""), (5, "MIT", None), (7, "CC-BY-NC-4.0", None)]
    assert [(r["license"], r["similarity"]) for r in got if r["doc_id"] == 6] == [(None, None)]
    assert licenses.scan(spark.createDataFrame([], "doc_id long, path string, text string")).collect() == []


def test_relatives_are_told_apart(spark):
    # Many other texts, made up for the test, so that the words of notices are as rare as in a corpus.
    rows = [(k, text) for k, text in enumerate(NOTICES)] + [(1000 + k, "the work is in this and of a text to use") for k in range(2000)]
    got = licenses.notices(spark.createDataFrame(rows, "id long, text string"), licenses.TEMPLATES, 0.8).where("id < 1000").collect()
    assert {rows[r["id"]][1]: r["license"] for r in got} == NOTICES
