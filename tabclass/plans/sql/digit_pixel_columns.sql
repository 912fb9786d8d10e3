SELECT image_id, target,
       pixels[1] AS p0, pixels[2] AS p1, pixels[3] AS p2, pixels[4] AS p3, pixels[5] AS p4, pixels[6] AS p5, pixels[7] AS p6, pixels[8] AS p7,
       pixels[9] AS p8, pixels[10] AS p9, pixels[11] AS p10, pixels[12] AS p11, pixels[13] AS p12, pixels[14] AS p13, pixels[15] AS p14, pixels[16] AS p15,
       pixels[17] AS p16, pixels[18] AS p17, pixels[19] AS p18, pixels[20] AS p19, pixels[21] AS p20, pixels[22] AS p21, pixels[23] AS p22, pixels[24] AS p23,
       pixels[25] AS p24, pixels[26] AS p25, pixels[27] AS p26, pixels[28] AS p27, pixels[29] AS p28, pixels[30] AS p29, pixels[31] AS p30, pixels[32] AS p31,
       pixels[33] AS p32, pixels[34] AS p33, pixels[35] AS p34, pixels[36] AS p35, pixels[37] AS p36, pixels[38] AS p37, pixels[39] AS p38, pixels[40] AS p39,
       pixels[41] AS p40, pixels[42] AS p41, pixels[43] AS p42, pixels[44] AS p43, pixels[45] AS p44, pixels[46] AS p45, pixels[47] AS p46, pixels[48] AS p47,
       pixels[49] AS p48, pixels[50] AS p49, pixels[51] AS p50, pixels[52] AS p51, pixels[53] AS p52, pixels[54] AS p53, pixels[55] AS p54, pixels[56] AS p55,
       pixels[57] AS p56, pixels[58] AS p57, pixels[59] AS p58, pixels[60] AS p59, pixels[61] AS p60, pixels[62] AS p61, pixels[63] AS p62, pixels[64] AS p63
FROM digit_images
WHERE len(pixels) = 64 AND len(list_filter(pixels, lambda v: v IS NULL OR isnan(v))) = 0 AND target BETWEEN 0 AND 9
