"""Usual wordings of licence notices, by licence family: what the classifier learns from."""

NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
        "This project is available under the terms of the Apache License 2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Released under the BSD 3-Clause License",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
        "Shared under CC BY-NC-SA 4.0 for non-commercial use only",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Distributed under the GPL v3 license",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1",
        "Distributed under the LGPL license",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "This project is licensed under the terms of the MIT license",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Released under the Mozilla Public License 2.0",
    ],
}

# Sentences with the same words that grant nothing; made up.
OTHER = [
    "You need a driving license to rent a car in this country",
    "The license fee for television went up again this year",
    "All rights reserved, no part of this book may be copied without permission",
    "The city granted the restaurant a new license to serve drinks",
    "Permission to enter the building is given at the front desk",
    "The software is free of charge for students of the university",
    "She works as a licensed engineer under the new terms",
    "The general public is invited to the opening on Sunday",
    "Our public library has released a new version of its catalogue",
    "The source of the river lies in the mountains",
    "This work was shown in the museum under glass",
    "The conditions of use are printed on the back of the ticket",
]
