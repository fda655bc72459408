"""Direct NumPy statements of the image rules, row by row, for comparison."""

import math

import numpy as np


def tile_xy(det, img):
    dra = ((det["ra"] - img["ra"] + 180.0) % 360.0) - 180.0
    x = (img["width"] - 1) / 2 + dra * math.cos(math.radians(img["dec"])) / img["deg_per_px"]
    y = (img["height"] - 1) / 2 + (det["dec"] - img["dec"]) / img["deg_per_px"]
    X, Y = math.floor(x + 0.5), math.floor(y + 0.5)
    inside = 0 <= X < img["width"] and 0 <= Y < img["height"]
    return x, y, X, Y, inside


def pixel(img, tx, ty):
    w, h, p = img["width"], img["height"], img["pixels"]
    if not (0 <= tx < w and 0 <= ty < h):
        return None
    k = ty * w + tx
    return p[k] if k < len(p) else None


def cutout(det, img, size=21):
    x, y, X, Y, inside = tile_xy(det, img)
    if not inside:
        return None
    h = (size - 1) // 2
    pix = [pixel(img, X - h + i, Y - h + j) for j in range(size) for i in range(size)]
    return {"cx": x - X + h, "cy": y - Y + h, "pixels": pix, "size": size}


def reproject(cut, sun_angle):
    s = cut["size"]
    c = (s - 1) / 2
    t = math.radians(sun_angle)
    out = []
    for v in range(s):
        for u in range(s):
            sx = cut["cx"] + math.cos(t) * (u - c) - math.sin(t) * (v - c)
            sy = cut["cy"] + math.sin(t) * (u - c) + math.cos(t) * (v - c)
            sx = round(sx) if abs(sx - round(sx)) < 1e-9 else sx
            sy = round(sy) if abs(sy - round(sy)) < 1e-9 else sy
            x0, y0 = math.floor(sx), math.floor(sy)
            fx, fy = sx - x0, sy - y0
            total, bad = 0.0, False
            for dx, dy in ((0, 0), (1, 0), (0, 1), (1, 1)):
                wgt = (fx if dx else 1 - fx) * (fy if dy else 1 - fy)
                if (fx if dx else 1 - fx) > 0 and (fy if dy else 1 - fy) > 0:
                    xi, yi = x0 + dx, y0 + dy
                    val = cut["pixels"][yi * s + xi] if 0 <= xi < s and 0 <= yi < s else None
                    if val is None:
                        bad = True
                    else:
                        total += wgt * val
            out.append(None if bad else total)
    return out


def median(values):
    v = sorted(values)
    n = len(v)
    if n == 0:
        return None
    return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2


def aperture(det, img, r=5.0, r_in=10.0, r_out=15.0):
    x, y, X, Y, inside = tile_xy(det, img)
    if not inside:
        return None
    w, h = img["width"], img["height"]
    ap, ann = [], []
    for k, val in enumerate(img["pixels"][: w * h]):
        if val is None:
            continue
        d = math.hypot(k % w - x, k // w - y)
        if d <= r:
            ap.append(val)
        elif r_in < d <= r_out:
            ann.append(val)
    bg = median(ann)
    flux = None if bg is None else sum(ap) - len(ap) * bg
    mag = zp = img["zp"]
    mag = zp - 2.5 * math.log10(flux) if flux is not None and flux > 0 and zp is not None else None
    err = None
    if flux is not None and flux > 0 and len(ann) >= 2:
        err = 1.0857 * float(np.std(ann, ddof=1)) * math.sqrt(len(ap)) / flux
    return {"x": x, "y": y, "n_ap": len(ap), "n_ann": len(ann), "bg": bg, "flux": flux, "mag": mag, "mag_err": err}
