"""Small hand-written pages for extraction tests. All names and values are made up."""

import datetime as dt

GOLDEN = """<html><head><title>Monitoring</title></head><body>
<h3>PKK.DN.IDJKT.1 - KM CONTOH - 2</h3>
<div>Nakhoda <span class="badge bg-info">NAKHODA : BUDI</span></div>
<table>
<tr><td>Nama Perusahaan</td><td>:</td><td>PT CONTOH</td><td>GT / DWT</td><td>:</td><td>500 / 900</td></tr>
<tr><td>Bendera / Call Sign / IMO</td><td>:</td><td>ID / YB01 / 9000001</td></tr>
<tr><td>Draft Depan / Belakang / Max</td><td>:</td><td>3 / 4 / 5</td></tr>
<tr><td>Panjang / Lebar</td><td>60 / 12</td></tr>
</table>
<table>
<tr><td>ETA</td><td>:</td><td>2025-01-05 08:00</td><td>ETD</td><td>:</td><td>2025-01-07 08:00</td></tr>
<tr><td>Jenis Trayek</td><td>:</td><td>Liner</td><td>Singgah</td><td>:</td><td>IDSUB</td></tr>
</table>
<table>
<tr><th>Layanan</th><th>Waktu Permohonan</th><th>Waktu Persetujuan</th><th>Proses</th><th>Status</th>
    <th>Verifikator</th><th>Nomor Produk</th><th>Lokasi Sandar</th><th>Status Integrasi</th></tr>
<tr><td>PKK</td><td>t1</td><td>t2</td><td>p</td><td>OK</td></tr>
<tr><td>SPK PANDU</td><td>t3</td><td>t4</td><td>p</td><td>OK</td>
    <td>PT PELINDO JASA MARITIM</td><td>P-7</td><td>Berth 1</td><td>Sent</td></tr>
<tr><td>SPB</td><td>t5</td><td>t6</td><td>p</td><td>WAIT</td></tr>
<tr><td>SPK TUNDA</td><td>t7</td><td>t8</td><td>p</td><td>OK</td><td>PT PANDU SWASTA</td><td>T-1</td></tr>
</table>
</body></html>"""

HEADER_ROW = (
    "<tr><th>Layanan</th><th>Waktu Permohonan</th><th>Waktu Persetujuan</th><th>Proses</th><th>Status</th>"
    "<th>Verifikator</th><th>Nomor Produk</th><th>Lokasi Sandar</th><th>Status Integrasi</th></tr>"
)
SHIP_TABLE = "<table><tr><td>Nama Perusahaan</td><td>:</td><td>PT A</td></tr></table>"
SCHEDULE_TABLE = "<table><tr><td>ETA</td><td>:</td><td>e</td><td>ETD</td><td>:</td><td>d</td></tr></table>"


def service_row(service, verifier="V", product="P-1", requested="r", status="OK"):
    cells = [service, requested, "a", "p", status, verifier, product, "B", "S"]
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def call_page(title, *services, head=None):
    rows = "".join(services)
    return (f"<html><body><h3>{title}</h3>{SHIP_TABLE}{SCHEDULE_TABLE}"
            f"<table>{head or HEADER_ROW}{rows}</table></body></html>")


def pages_frame(spark, htmls, call_ids=None, status=200):
    when = dt.datetime(2025, 1, 1)
    rows = [
        (i + 1, (call_ids[i] if call_ids else f"C{i + 1}"), "IDJKT", status, h, when + dt.timedelta(hours=i))
        for i, h in enumerate(htmls)
    ]
    return spark.createDataFrame(
        rows, "page_id long, call_id string, port string, status int, html string, fetched_at timestamp"
    )
