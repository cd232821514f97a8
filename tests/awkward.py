"""Small input tables covering edge cases. All rows are synthetic, including the malformed pages and strings."""

from math import inf, nan

from tests.building import (
    NAV_CSS_CLASS,
    SHOP_URL,
    at,
    make_cache_entry,
    make_capture,
    render_result_count,
    make_store_document,
    fetch,
    make_grid_fetch,
    render_listing_page,
    render_menu,
    make_product,
    make_raw_product,
    make_raw_store,
    search,
    store,
    render_tile,
)

NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
TILDE = "\N{COMBINING TILDE}"
CART = "\N{SHOPPING TROLLEY}"
FULL_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EDGE_CASE_SUPERMARKETS = ["", "007", "Sur", "a/b=c%20", "Día y Noche", "x" * 300]

STORE_DOCUMENTS = [
    make_store_document(
        "json",
        """{"stores": [
            {"codtda": "007", "direccion": " Calle \\u00d1 ", "latitude": 40.5, "longitude": "-3.123456785"},
            {"codtda": 7, "horario": null, "latitude": 41.0, "longitude": 5e-05, "otro": {"a": [1]}},
            {"codtda": "a", "latitude": "100.5"}, {"codtda": "a", "direccion": "segunda", "latitude": "1e1"},
            {"codtda": "a", "direccion": "tercera"}, {"codtda": 1e22, "codtda": 2.50}, {}]}""",
    ),
    make_store_document(
        "json", '{"stores": [{"codtda": "007", "direccion": "tarde"}]}'
    ),
    *(
        make_store_document("json", body)
        for body in (None, "", "null", "[]", "{}", '{"stores": []}', '{"stores": {}}')
    ),
    *(
        make_store_document("json", '{"stores": [{"codtda": "x"}' + suffix)
        for suffix in (", 1]}", ", null]}", ",]}", "]} y", "]}}", "")
    ),
    make_store_document("json", "{'stores': [{'codtda': 'x'}]}"),
    make_store_document("json", '{"stores":[{"codtda":"1"}]},"total":1'),
    make_store_document("json", '[{"stores": [{"codtda": "x"}]}]'),
    *(
        make_store_document(
            "json", '{"stores": [{"codtda": "1"}]}', on=31, supermarket=chain
        )
        for chain in EDGE_CASE_SUPERMARKETS
    ),
    make_store_document(
        "xml",
        f"""<?xml version="1.0"?><markers>
        <marker lat="40.4" lng="-3.7" codsa="007" address=" Sol & Luna " address2="" postal="28001" city="Le&oacute;n"
                hours1="L-S 9-21" hours2="{NBSP}D 10-15" name=" Uno "/>
        <marker lat="41" lng="2" codsa="007"/>
        <MARKER LAT='90' lng=-180 codsa="" codat="B2">
        <marker lat=" +39.123455 " lng="-0.400005" codsa=" " codat="B3"/>
        <marker lat="0.00001" lng=".5" tcm="t" id="i"/>
        <marker lat="40" lng="-3" id="9"/><marker lat="40.0" lng="-3.00" id="10"/>
        <!-- <marker lat="1" lng="1" id="hidden"/> -->
        <marker lat="91" lng="0" id="x"/><marker lat="40,4" lng="1"/><marker lng="1"/><marker lat="NaN" lng="1"/>
        <marker lat="1d" lng="1"/><marker lat="2" lng="2" id="{"9" * 51}"/><marker lat="3" lng="3" id="cut""",
    ),
    make_store_document(
        "xml",
        '<marker lat="5" lng="5" codsa="007"/><marker lat="6" lng="6" codsa="a"/>',
    ),
    make_store_document("xml", None, on=31),
]

EDGE_CASE_TILES = f"""
    <script>var x = '<div class="product">';</script><!-- {render_tile("Oculto")} -->
    <div class="product"></div><div class="product-banner"></div><div class="Product"></div>
    <DIV CLASS='a product'><div class=image-container><a href="foto/../f?a=1&amp;b=2"><img class="tile-image"></a>
      </div><div class="tile-body"></div>
      <div class="tile-body"><p class="price"><b class="sales"><i class="value">9</div>
      <div class="pdp-link"><h2 class="product-name-gtm link"> Pan <br>{NBSP}&amp; <em> sal </em> 1 < 2</div>
    </span></DIV>
    {render_tile("Vacío", href="")}{render_tile("Fuera", href="//cdn.example/x")}{render_tile("Sube", href="../../a/./b/..")}
    {render_tile("Leche", "9,99", "-10%")}{render_tile("Leche", "1,00", "-9%")}{render_tile("Leche", "1.234,50 €", "3x2")}
    {render_tile("Queso", "2,00")}{render_tile("Queso", "Agotado")}<div class="product"><a href>sin cerrar{render_tile("Dentro")}"""

FETCH_LOG = [
    fetch("/", render_menu("/viejo/")),
    fetch(
        "/",
        render_menu(
            "/Frescos/fruta/",
            f"{SHOP_URL}/bebe?x=/y",
            "/frescos/",
            "/",
            "/a b*~ñ/",
            "/sin-pagina/",
            "/enorme/",
        )
        + '<a>Ver todo</a><a href="/no/"><b>Ver todo</b></a><a href="/no/">ver todo</a>'
        + '<a href="/no/">Ver todo<!-- --></a><a href="/si/">Ver&#32;todo &raquo;</a>',
        minute=1,
        params=[],
    ),
    fetch("/", render_menu("/error/"), status=500, minute=2),
    fetch("/", render_menu("/con-params/"), minute=3, params=[("a", "1")]),
    fetch("/frescos/", None, status=None, minute=4),
    fetch("/frescos/", "lento", status=429, minute=9.999),
    fetch("/frescos/", render_result_count("3.50 Resultados"), minute=10),
    fetch("/bebe/", render_result_count("5")),
    fetch("/a b*~ñ/", '<p class="product-results-count"> 2 311 Resultados'),
    fetch("/enorme/", render_result_count("9" * 30)),
    fetch("/si/", render_result_count(f"1{NBSP}01 x")),
    fetch("/suelta/", render_result_count("100"), status=399),
    fetch("/dos/niveles/", render_result_count("7")),
    fetch("/nula/", None),
    make_grid_fetch("frescos", 0, 100, EDGE_CASE_TILES),
    make_grid_fetch("frescos", 100, 100, "", status=404),
    make_grid_fetch("frescos", 200, 100, None),
    make_grid_fetch("frescos", 300, 50, render_tile("Tras la vacía")),
    make_grid_fetch("bebe", 0, 5, render_tile("Nunca pedido")),
    make_grid_fetch("bebe", 0, 100, render_tile("Viejo")),
    make_grid_fetch("bebe", 0, 100, render_tile("Pañales")),
    make_grid_fetch("a b*~ñ", 0, 2, render_tile("Raro")),
    fetch("/grid?cgid=si&pmin=0.01&start=100&sz=1", render_tile("Tras un hueco")),
    fetch(
        "/x",
        "a",
        params=[
            ("b", None),
            (None, "é"),
            ("b", "A"),
            ("b", "A"),
            (CART, ""),
            (FULL_A, "&"),
        ],
    ),
    fetch(
        "/x",
        "b",
        status=503,
        params=[
            (FULL_A, "&"),
            ("b", "A"),
            (CART, ""),
            ("b", "A"),
            (None, "é"),
            ("b", None),
        ],
    ),
    fetch("/", None, on=31),
    fetch("/otra", "x", on=32, supermarket="Día y Noche"),
    *[fetch("/copia/", render_result_count("1"), minute=20, fetch_id=900)] * 3,
]

PAGE_CACHE = [
    make_cache_entry("/bebe/", render_result_count("150")),
    make_cache_entry("/frescos/", ""),
    make_cache_entry("/si/", None, on=40),
    make_cache_entry("/suelta/", "igual de vieja", on=30),
    make_cache_entry(
        "/grid?cgid=bebe&pmin=0.01&start=100&sz=50",
        render_tile("De la caché") + render_tile("Leche", "1,00", "-9%", "/b"),
    ),
    make_cache_entry("/nadie", "x"),
]

MALFORMED_IMPRESSION_LISTS = [
    '[{"item_name": "a"},]',
    "[{'item_name': 'a'}]",
    '[{"item_name": "a];"}]',
    '[{"item_name": "a"}] + [{}]',
    '[{"price": NaN}]',
    '[{"item_name":"a","price":1}],"more":[1]',
    *(
        f'[{{"item_name": "a"}}, {bad_item}]'
        for bad_item in ("1", "null", "[]", '"x"', '""')
    ),
    *(
        f'[{{"price": {bad_price}}}]'
        for bad_price in ("null", '"1,5"', '"nan"', '""', "1e999", "[1]", "true")
    ),
]

PROXY_CAPTURES = [
    make_capture(
        "/la-despensa",
        render_listing_page(
            [
                {
                    "item_name": " pan-tostado ",
                    "price": 1.005,
                    "coupon": "2x1",
                    "item_variant": "3 €/kg",
                },
                {"item_name": "-ñoquis-de-PATATA"},
                {
                    "item_name": "sal",
                    "price": f" 0.4{NBSP}",
                    "coupon": None,
                    "item_variant": 2.0,
                },
                {"item_name": None, "price": -1.5, "coupon": 10},
                {"price": 1e-05},
                {"item_name": 12, "price": 1e9},
                {"item_name": "sal", "price": 7},
                {"item_name": "leche-entera", "price": "+1e1"},
            ],
            ("pan-tostado", " "),
            ("pan-tostado", "Pan <b>Tostado</b> 500 g"),
            ("pan-tostado", "Ignorado"),
            ("Sal", "Otra sal"),
        )
        + '<h2 class="product-card__title">sin enlace</h2><h2 class="product-card__title"><a href="/uno">x</a></h2>'
        + '<h2 class="x product-card__title"><a href=" https://h.example//s//con espacio?a/b ">Y</a><a>Z</a></h2>'
        + '<a href="?p=2#arriba">más</a>',
    ),
    make_capture(
        "/la-despensa?p=2",
        render_listing_page([{"item_name": "sal", "price": 9}])
        + '<a href="x/../BEBE_cat20002">b</a>',
    ),
    make_capture(
        "/BEBE_cat20002",
        render_listing_page([{"item_name": "tarrito"}])
        + '<a href="/la-despensa"></a><a href="">',
    ),
    make_capture(
        "/cat20007",
        render_listing_page(
            [{"item_name": "retirado"}, {"item_name": "pienso", "price": 1}]
        ),
    ),
    make_capture(
        "/cat20008", render_listing_page([{"item_name": "pienso", "price": 2}])
    ),
    make_capture("/cat20007", None, status=500),
    make_capture("/CAT20007", render_listing_page([{"item_name": "heno"}])),
    make_capture("/vacia", render_listing_page([])),
    make_capture(
        "/rota",
        b"\xff" + render_listing_page([{"item_name": "a"}], ("a", "A")).encode(),
    ),
    *(
        make_capture(f"/mala/{i}", render_listing_page(text, ("a", "A")))
        for i, text in enumerate(MALFORMED_IMPRESSION_LISTS)
    ),
    *(
        make_capture(
            "/" + CART * 90 + suffix, render_listing_page([{"item_name": suffix}])
        )
        for suffix in ("uno", "dos")
    ),
    make_capture("/ir?a=https://otra.example/b", ""),
    make_capture("/json", "{}", content_type="application/json"),
    make_capture("/grande", "x", content_type="TEXT/HTML"),
    make_capture("/sin-tipo", "x", content_type=None),
    make_capture("", "x", url="https://otro.example/"),
    make_capture(
        "/",
        f"""<nav><a href="/cuenta">Cuenta</a></nav><nav class="a {NAV_CSS_CLASS}">
        <a href="/supermercado/Bebe/cat20006/c"> Bebé <i>&amp;</i> mamá</a><a href="/s/bebe/?x=cat1">B</a>
        <a href="la-despensa">Despensa</a><a href="/">Inicio</a><a href="">Nada</a><a href="/s/logo"><img></a>
        </nav><nav class="{NAV_CSS_CLASS}"><a href="/vacia">Pie</a></nav>""",
    ),
    *(
        make_capture(
            f"/p/{i}", f'<a href="{i + 1}">></a><a href="./{i - 1}"><</a>', on=31
        )
        for i in range(1, 12)
    ),
    make_capture("/", f'<nav class="{NAV_CSS_CLASS}"><a href="p/1">Uno</a>', on=31),
    *[
        make_capture(
            "/copia",
            render_listing_page([{"item_name": "copia"}]),
            seq=900,
            supermarket="a/b=c%20",
        )
    ]
    * 3,
]

RAW_STORES = [
    *(
        make_raw_store("a", text)
        for text in (
            "40.123456785",
            "-40.123456785",
            "95",
            "40,4",
            "+40",
            "",
            None,
            "1\n",
            "5.",
        )
    ),
    *(
        make_raw_store("b", text)
        for text in ("-", "100.5", "1.2.3", "99.999999999", "1-")
    ),
    make_raw_store("c", longitude="1000"),
    make_raw_store(None, address=None),
    make_raw_store(None),
    make_raw_store(CART * 50),
    *[make_raw_store("9" * 51, address=None)] * 2,
    make_raw_store("solo", "-", on=28),
    *(make_raw_store("", on=31, supermarket=chain) for chain in EDGE_CASE_SUPERMARKETS),
]

TILE_PRICES = [
    "1,25",
    "1.25",
    "12",
    "2,675",
    "1.234 €",
    "2 x 1,50 €",
    "-1,50",
    "",
    "Agotado",
    None,
    ", €",
    ",5",
    "٣",
]
INVALID_TILE_PRICES = [
    "1.234,56 €",
    "1,234.56",
    ",",
    ",,",
    "1,25 €/ud.",
    "100000000",
    "99999999,995",
]
IMPRESSION_PRICES = ["1.5", "0.005", "-1.5", "1,5", "nan", " 1", "1e-05", "1e999"]
IMPRESSION_PRICES += [".", "1.2.3", "1" * 9, "", None, "+.5"]
HALF_LITRE_PRICES = [
    ("1", "2 €/l"),
    ("2", "2 €/l"),
    ("1", "0,40 €/100 ml"),
    ("9", "1 €/kg"),
    ("1", "0 €/l"),
    ("0", "2 €/l"),
]

RAW_PRODUCTS = [
    *(
        make_raw_product(f"Precio {i}", text)
        for i, text in enumerate(TILE_PRICES + INVALID_TILE_PRICES)
    ),
    make_raw_product("Leche entera", "5,00", discount_value="-10%"),
    make_raw_product("Leche entera", "1,00", discount_value="-9%", url="primera"),
    make_raw_product("Leche entera", "1,00", discount_value="-9%", url="segunda"),
    *(
        make_raw_product("Zumo 500 ml", price, price_per_unit=unit_price)
        for price, unit_price in HALF_LITRE_PRICES
    ),
    make_raw_product("Nulo gana", "1", discount_value=None),
    make_raw_product("Nulo gana", "2", discount_value="3x2"),
    *(
        make_raw_product("Sin precio gana", text)
        for text in ("9,99", "Agotado", "10,99")
    ),
    *(make_raw_product("Orden", discount_value=text) for text in (FULL_A, CART)),
    *(make_raw_product(name, on=31) for name in ("", " ", None, None)),
    *(
        make_raw_product(
            f"Vista {i}",
            text,
            feed="impression",
            supermarket="mercados",
            url="/u",
            source_file=f"{i % 3}",
        )
        for i, text in enumerate(IMPRESSION_PRICES)
    ),
    *(
        make_raw_product(
            name,
            "2",
            on=31,
            feed="impression",
            discount_value=discount,
            extracted_category=category,
        )
        for name, discount, category in [
            (None, "None", None),
            ("", None, "Unknown"),
            (" ", " ", "Bebé"),
            (" ", "", ""),
        ]
    ),
    make_raw_product("Rechazado", "..", on=28, feed="impression"),
    make_raw_product("Otro canal", on=27, feed="other"),
]

STAGING_STORES = [
    store("solo", on=28),
    store("a", address=None),
    store("a", 41, schedule=None),
    store("a", 42),
    *(
        store(store_id, 43, address=f"de {store_id}")
        for store_id in ("10", None, "9", "9")
    ),
    store(None, 40.0001, address="sin id"),
    store(None, 44),
    store("", None, None, address="sin lugar"),
    store("m", on=29, name="mercados", holidays="cambiado"),
    store("m", on=28, name="mercados"),
]

STAGING_PRODUCTS = [
    make_product("Viejo", on=28),
    make_product("Leche entera", None, url=None),
    make_product("Leche entera", "3.00"),
    make_product("Pan tostado", "0.80", supermarket="mercados"),
    make_product("Piña"),
    make_product("Agua"),
    make_product("Agua", supermarket="otro"),
    make_product("", "2.00"),
    make_product("Sal", image=None),
    make_product("Nuevo de hoy"),
    make_product("De ayer", on=29, supermarket="atrasado"),
    make_product("Miel", "2.00", on=29, supermarket="gemelos"),
]

SCHEDULES = [
    None,
    " | ",
    "L-D 0-24",
    "S-L 22-2 | L 1-3",
    "S 23-0:01",
    "S 9-24|cerrado",
    "D 24-0",
    "D 24-24",
    "L-L 9-9",
    f"{NBSP}X 09:30-14 | X 14-15 | X 10-11|",
    "l 9-10 | L  9-10 | L 9-24:01 | L 9:5-10 | L 25-26 | L 9:60-10",
]

# A store id that is duplicated in its second daily snapshot.
DUPLICATE_STORES = [
    store("t", lat, on=day, name="gemelas")
    for day, lat in ((25, 30), (26, 31), (26, 30), (27, 32))
]

PROD_STORES = [
    store("a", on=27),
    store("a", on=28, address="Calle Nueva 2", holidays=None),
    store("a", 40, -3),
    store("b", 40.0001, on=27),
    store("b", 40.0001),
    store("c", None, None, on=28),
    *(store(store_id, None, None, is_active=None) for store_id in "cd"),
    store("cerrada", on=28),
    store("movida", 10, 10, on=28),
    store("movida", 10, None),
    store("inactiva", is_active=False, address="ñ " * 20_000),
    *(store(store_id, on=29, name="mercados") for store_id in "mnop"),
    *(
        store(
            f"fila {i}",
            round(40.001 + 0.00044 * i + 0.0002 * (i // 9), 8),
            name=f"red {i % 3}",
        )
        for i in range(25)
    ),
    *(store(f"h{i}", 20 + i, schedule=text) for i, text in enumerate(SCHEDULES)),
    *(store(f"polo {lon}", 89.9999, lon, name=f"polar {lon}") for lon in (0, 90, 180)),
    *(
        store(f"borde {lon}", 0, lon, name=f"borde {lon}")
        for lon in (-180, 179.9999, 179.995, 0, 180.5)
    ),
    store("imposible", 95),
    *DUPLICATE_STORES,
]

UNIT_PRICES = [
    "1.234,5 €/Kg",
    f"0,40{NBSP}€ / 100 ML.",
    "2€/unidad",
    "1.23 €/l",
    "1,234 €/l",
    "1 €/m",
    " ",
    None,
]
UNIT_PRICES += [
    "999999999999 €/litro",
    "999999999999 €/100 g",
    "9" * 50 + "€/ud",
    "1 €/l\n.",
]
DISCOUNTS = [
    "- 10 %",
    "-0%",
    "-100%",
    "3X2",
    "2x3",
    "2x2",
    "3x0",
    "2ª Unidad -50%",
    "2ª unidad -0%",
    "NONE",
    " ",
    None,
]


def _make_price_history(name, prices_by_day, **fields):
    """Build product rows from a mapping of day number to a price or a ``(price, discount)`` tuple."""
    offers = {
        day: offer if isinstance(offer, tuple) else (offer, "")
        for day, offer in prices_by_day.items()
    }
    return [
        make_product(name, price, day, discount_value=discount, **fields)
        for day, (price, discount) in offers.items()
    ]


# Products that are duplicated within a daily snapshot.
DUPLICATE_PRODUCTS = [
    make_product(name, price, day, supermarket="gemelos")
    for name, price, day in [
        *(
            ("Miel", "2.00", 28),
            ("Miel", "1.00", 29),
            ("Miel", "2.00", 29),
            ("Miel", "3.00", 30),
        ),
        *(("Nata", "1.00", 29), ("Nata", "1.00", 29)),
    ]
]

PROD_PRODUCTS = [
    *_make_price_history(
        "Leche entera",
        {
            -5: "0.50",
            20: "1.00",
            21: "0.90",
            24: None,
            25: ("0.82", "-10%"),
            30: ("5", "-10%"),
        },
    ),
    *_make_price_history(
        "Pan tostado",
        {
            20: ("1.00", "-5%"),
            21: ("1.00", None),
            25: ("1.00", "-5%"),
            30: ("0.80", "-20%"),
        },
    ),
    *_make_price_history(
        "Aceite", {-5: "4.00", 20: "4.01", 21: "0.80", 24: "4.02", 25: "20.03", 30: "0"}
    ),
    *_make_price_history("Arroz 1,1 kg", {20: "2.00", 21: "2.10"}, url="/arroz"),
    *_make_price_history("Arroz 1100g.", {24: "2.10"}, url="/arroz"),
    *_make_price_history("Arroz 900 GR", {25: "2.10"}, url="/arroz-2"),
    *_make_price_history("Arroz 0 g", {25: "1.00"}, url=None),
    *_make_price_history("Arroz 5 cl", {25: "1.00"}, url=None),
    *_make_price_history(
        "ARROZ-900-gr",
        {24: "2.00", 25: "2.20", 29: "2.20"},
        supermarket="mercados",
        url="/arroz",
    ),
    *_make_price_history(
        "arroz 900 gr", {24: "1.90", 25: "2.10", 29: "2.10"}, supermarket="mercados"
    ),
    *_make_price_history(
        "Leche de cabra",
        {24: "2.00", 25: "2.00", 29: "2.00"},
        supermarket="mercados",
        url="/arroz",
    ),
    *_make_price_history("Retirado", {20: "1.00", 21: "1.00"}),
    make_product("Retirado", on=-5, is_active=None),
    make_product("Piña"),
    make_product(f"PIN{TILDE}A", supermarket=f"Di{ACUTE}a y Noche"),
    make_product("Pan", is_active=False),
    *(make_product("Sal", supermarket=chain) for chain in ("sur", "", "Sur")),
    make_product(""),
    make_product("¿?", supermarket="Sur"),
    make_product(
        'Leche con leche y más LECHE "2ª" año2\r\n\\ bio-natural 1,5l',
        price="99999999.99",
    ),
    make_product(
        "Omega-3 +20% 1.5l 1/2 de https://www.shop.example/a/b y hola@shop.example"
    ),
    make_product("leche " + "de " * 1200 + "vaca"),
    *(
        make_product(f"Unidad {i}", price_per_unit=text)
        for i, text in enumerate(UNIT_PRICES)
    ),
    *(
        make_product(f"Leche en oferta {i}", "3.00", discount_value=text)
        for i, text in enumerate(DISCOUNTS)
    ),
    *(
        make_product(f"Corto {i}", on=day, supermarket="parcial")
        for day, n in ((26, 5), (27, 2), (28, 1))
        for i in range(n)
    ),
    *DUPLICATE_PRODUCTS,
]

TERMS = [
    *(
        "leche",
        "LECHES",
        "pan",
        "piña",
        f"pin{TILDE}a",
        "leche entera",
        "leche cabra",
        "leche vaca",
        "leche leche",
    ),
    *(
        '"leche de cabra"',
        '"leche cabra"',
        '"de la leche de',
        "leche or piña",
        "or leche OR de or",
        "leche or leche",
    ),
    *("sur pan", "mercados", "mercados leche", "día"),
    *("pan -tostado", "-leche", '-"leche entera" -sur', 'pan-"tostado"'),
    *(
        'leche - "entera"',
        "sal or -sur",
        "bio-natural",
        "año2",
        "2ª",
        "más",
        '"or"',
        "de",
        "",
        " ",
        "¿?",
        '""',
        None,
    ),
    *(
        "omega-3",
        "omega 3",
        "+20",
        "1.5",
        "5",
        "1/2",
        "www.shop.example",
        "hola@shop.example",
        "-bio-natural",
    ),
    *("lehce", "lech", "leches lecha", "ssal", "arros", f"leche{NBSP}entera", "-or"),
]

SEARCH_LOG = [
    *(
        search(term, visitor_id=i % 5 or None, minute=7 * i)
        for i, term in enumerate(TERMS)
    ),
    *(search("leche", on=day) for day in (-9, 20, 23, 29, 40)),
    *(
        search("sal", latitude=lat, longitude=lon)
        for lat, lon in [(90, 0), (0, 180), (-0.0, 0), (40.09, -3)]
    ),
    *(
        search("sal", latitude=lat, longitude=lon)
        for lat, lon in [(None, 0), (91, 0), (nan, 0), (0, inf)]
    ),
    *(
        search(term, visitor_id=9, minute=minute, on=28)
        for term, minute in [(None, 1400), ("b", 1460), ("a", 1430)]
    ),
    search("c", visitor_id=9, searched_at=at(28, minutes=1490, microseconds=1)),
    search("miel", on=29),
    *[search("pan", visitor_id=9, query_id=900)] * 3,
]

MATCH_LABELS = [
    {
        "left_supermarket": "sur",
        "left_name": left,
        "right_supermarket": "",
        "right_name": right,
        "same_product": is_match,
    }
    for left, right, is_match in [
        ("Leche entera 1 l", "LECHE ENTE. 1000 ML", True),
        ("LECHE ENTE. 1000 ML", "Leche entera 1 l", False),
        ("Leche entera 1 l", "Leche entera 2 l", False),
        ("", "", True),
        ("¿?", "Pan " + "9" * 400 + " g", None),
    ]
]

TABLES = {
    "store_documents": STORE_DOCUMENTS,
    "fetch_log": FETCH_LOG,
    "page_cache": PAGE_CACHE,
    "proxy_captures": PROXY_CAPTURES,
    "raw_stores": RAW_STORES,
    "raw_products": RAW_PRODUCTS,
    "staging_stores": STAGING_STORES,
    "staging_products": STAGING_PRODUCTS,
    "prod_stores": PROD_STORES,
    "prod_products": PROD_PRODUCTS,
    "search_log": SEARCH_LOG,
    "match_labels": MATCH_LABELS,
}
