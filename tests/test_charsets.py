"""Tests for character set detection, using short synthetic texts in known encodings."""

from cloakroom.operators.charsets import detect_charsets
from cloakroom.sources.tables import SCHEMAS
from tests.support import table

TEXTS = {
    (
        "windows-1252",
        "cp850",
        "macintosh",
        "utf-8",
    ): "Hélène Lefèvre|déclaration reçue à Besançon|dégâts légers",
    (
        "windows-1252",
        "cp850",
        "utf-16le",
        "utf-16be",
    ): "Jürgen Weiß|Schäden größer|Prüfung läuft|München",
    (
        "windows-1250",
        "iso-8859-2",
        "cp852",
    ): "Małgorzata Wiśniewska|szkodę zgłoszoną późno należy sprawdzić|Łódź",
    (
        "windows-1250",
        "iso-8859-2",
    ): "Tomáš Dvořák|škoda již ohlášena, čeká na šetření|Plzeň",
    (
        "windows-1251",
        "koi8-r",
        "cp866",
        "iso-8859-5",
        "utf-16le",
    ): "1|Анна Смирнова|заявление принято и ждёт проверки",
    (
        "windows-1253",
        "utf-8",
    ): "Ελένη Παπαδάκη|η αίτηση παραλήφθηκε και περιμένει έλεγχο",
    ("windows-1254",): "Ayşe Yılmaz|başvuru alındı, değerlendirme için sırada",
    ("windows-1255",): "שרה לוי|הבקשה התקבלה וממתינה לבדיקה של המשרד",
    ("windows-1256",): "ليلى حسن|تم استلام الطلب وهو في انتظار المراجعة",
    ("windows-1257",): "Jānis Bērziņš|pieteikums saņemts un gaida pārbaudi Rīgā",
    ("shift_jis", "euc-jp"): "山田花子|申請を受け付けました。ただいま確認しています",
    ("utf-16le", "utf-16be"): "申請を受け付けました。" * 9,
    ("euc-kr",): "김민지|신청서가 접수되었으며 검토를 기다리고 있습니다",
    ("gbk",): "王小明|申请已经收到，正在等待工作人员审核",
    ("big5",): "王小明|申請已經收到，正在等待工作人員審核",
    ("ascii", "utf-16le", "utf-16be"): "Ann Smith|claim received",
}


def test_detects_known_encodings(spark):
    files = [
        (charset, f"{text}\r\n" * 3)
        for charsets, text in TEXTS.items()
        for charset in charsets
    ]
    files += [
        (charset, "\N{BYTE ORDER MARK}a|b\n")
        for charset in ("utf-8", "utf-16le", "utf-16be", "utf-32le")
    ]
    lines = [
        (file_id, line_no, line)
        for file_id, (charset, text) in enumerate(files)
        for line_no, line in enumerate(text.encode(charset).split(b"\n"))
    ]
    detections = sorted(
        detect_charsets(table(spark, SCHEMAS["feed_lines"], lines)).collect()
    )
    assert [detection.charset for detection in detections] == [
        charset for charset, _ in files
    ]
    assert all(0.3 < detection.confidence <= 1 for detection in detections)


def test_confidence_increases_with_sample_size(spark):
    lines = [
        (0, 0, b"caf\xe9"),
        *[(1, line_no, "Hélène à Besançon".encode("cp1252")) for line_no in range(20)],
    ]
    small_file, large_file = sorted(
        detect_charsets(table(spark, SCHEMAS["feed_lines"], lines)).collect()
    )
    assert small_file.charset == large_file.charset == "windows-1252"
    assert small_file.confidence < 0.9 < large_file.confidence
