"""Public suffixes: the names under which anyone can register a domain.

The table holds the suffixes of two parts in the domains of countries, without
the places of Norway and Italy.  It is taken from the Public Suffix List
(publicsuffix.org, MPL 2.0), which can be used in its place as a whole.
"""

from __future__ import annotations

#: Names that count as suffixes in every country (co.uk, com.br).
_EVERYWHERE = ("ac", "co", "com", "edu", "gov", "net", "org")
_COUNTRIES = """
ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz ca cc cd cf cg ch ci ck cl
cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt
gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly
ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr
ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt
tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt zm zw
""".split()
#: Countries in which every second name is a suffix.
_ALL_NAMES = ("bd", "ck", "er", "fk", "jm", "kh", "mm", "np", "pg")
#: More names of single countries.
_MORE = """
ac: mil
ad: nom
ae: mil sch
ag: nom
ai: off
al: mil
am: commune
ao: ed gv it og pb
ar: bet coop gob int mil musica mutual senasa tur
at: gv or
au: act asn conf id info nsw nt oz qld sa tas vic wa
az: biz info int mil name pp pro
ba: mil
bb: biz info store tv
bg: 0 1 2 3 4 5 6 7 8 9 a b c d e f g h i j k l m n o p q r s t u v w x y z
bi: or
bj: asso barreau gouv
bo: academia agro arte blog bolivia ciencia cooperativa democracia deporte ecologia economia empresa gob indigena industria info int
 medicina mil movimiento musica natural nombre noticias patria plurinacional politica profesional pueblo revista salud tecnologia tksat
 transporte tv web wiki
br: 9guacu abc adm adv agr aju am anani aparecida app arq art ato b barueri belem bhz bib bio blog bmd boavista bsb campinagrande
 campinas caxias cim cng cnt contagem coop coz cri cuiaba curitiba def des det dev ecn eco emp enf eng esp etc eti far feira flog
 floripa fm fnd fortal fot foz fst g12 geo ggf goiania gru imb ind inf jab jampa jdf joinville jor jus leg lel log londrina macapa
 maceio manaus maringa mat med mil morena mp mus natal niteroi not ntr odo ong osasco palmas poa ppg pro psc psi pvh qsl radio rec
 recife rep ribeirao rio riobranco riopreto salvador sampa santamaria santoandre saobernardo saogonca seg sjc slg slz sorocaba srv taxi
 tc tec teo the tmp trd tur tv udi vet vix vlog wiki zlg
by: mil of
ca: ab bc gc mb nb nf nl ns nt nu on pe qc sk yk
ci: asso ed go gouv int md or presse
cl: gob mil
cn: ah bj cq fj gd gs gx gz ha hb he hi hk hl hn jl js jx ln mil mo nm nx qh sc sd sh sn sx tj tw xj xz yn zj
co: arts firm info int mil nom rec web
cr: ed fi go or sa
cu: inf
cv: int nome
cy: biz ekloges ltd mil press pro tm
do: art gob mil sld web
dz: art asso pol soc tm
ec: fin gob info k12 med mil pro
ee: aip fie lib med pri riik
eg: eun mil name sci
es: gob nom
et: biz info name
fi: aland
fj: biz info mil name pro
fr: aeroport asso avocat avoues cci chambagri chirurgiens-dentistes experts-comptables geometre-expert gouv greta huissier-justice
 medecin nom notaires pharmacien port prd tm veterinaire
ge: mil pvt
gh: mil
gi: ltd mod
gp: asso mobi
gt: gob ind mil
gu: guam info web
hk: idv
hn: gob mil
hr: from iz name
ht: adult art asso coop firm gouv info med perso pol pro rel shop
hu: 2000 agrar bolt casino city erotica erotika film forum games hotel info ingatlan jogasz konyvelo lakas media news priv reklam sex
 shop sport suli szex tm tozsde utazas video
id: biz desa go mil my or ponpes sch web
il: idf k12 muni
im: tt tv
in: firm gen ind mil nic res
iq: mil
ir: id sch
is: int
it: lom
jo: mil name sch
jp: ad aichi akita aomori chiba ed ehime fukui fukuoka fukushima gifu go gr gunma hiroshima hokkaido hyogo ibaraki ishikawa iwate kagawa
 kagoshima kanagawa kochi kumamoto kyoto lg mie miyagi miyazaki nagano nagasaki nara ne niigata oita okayama okinawa or osaka saga
 saitama shiga shimane shizuoka tochigi tokushima tokyo tottori toyama wakayama yamagata yamaguchi yamanashi
ke: go info me mobi ne or sc
kg: mil
ki: biz info
km: ass asso coop gouv medecin mil nom notaires pharmaciens prd presse tm veterinaire
kp: rep tra
kr: busan chungbuk chungnam daegu daejeon es gangwon go gwangju gyeongbuk gyeonggi gyeongnam hs incheon jeju jeonbuk jeonnam kg mil ms
 ne or pe re sc seoul ulsan
kw: emb ind
kz: mil
la: info int per
lk: assn grp hotel int ltd ngo sch soc web
ls: biz info sc
lv: asn conf id mil
ly: id med plc sch
ma: press
mc: asso tm
me: its priv
mg: mil nom prd tm
mk: inf name
ml: gouv presse
mu: or
mv: aero biz coop info int mil museum name pro
mw: biz coop int museum
mx: gob
my: biz mil name
mz: adv mil
na: ca cc dr in info mobi mx name or pro school tv us ws
nc: asso nom
nf: arts firm info other per rec store web
ng: i mil mobi name sch
ni: biz gob in info int mil nom web
no: lom mil museum priv
nr: biz info
nz: cri geek gen govt health iwi kiwi maori mil parliament school
om: med museum pro
pa: abo gob ing med nom sld
pe: gob mil nom
ph: i mil ngo
pk: biz fam gob gok gon gop gos info web
pl: agro aid atm augustow auto babia-gora bedzin beskidy bialowieza bialystok bielawa bieszczady biz boleslawiec bydgoszcz bytom cieszyn
 czeladz czest dlugoleka elblag elk glogow gmina gniezno gorlice grajewo gsm ilawa info jaworzno jelenia-gora jgora kalisz karpacz
 kartuzy kaszuby katowice kazimierz-dolny kepno ketrzyn klodzko kobierzyce kolobrzeg konin konskowola kutno lapy lebork legnica lezajsk
 limanowa lomza lowicz lubin lukow mail malbork malopolska mazowsze mazury media miasta mielec mielno mil mragowo naklo nieruchomosci
 nom nowaruda nysa olawa olecko olkusz olsztyn opoczno opole ostroda ostroleka ostrowiec ostrowwlkp pc pila pisz podhale podlasie
 polkowice pomorskie pomorze powiat priv prochowice pruszkow przeworsk pulawy radom rawa-maz realestate rel rybnik rzeszow sanok sejny
 sex shop sklep skoczow slask slupsk sos sosnowiec stalowa-wola starachowice stargard suwalki swidnica swiebodzin swinoujscie szczecin
 szczytno szkola targi tarnobrzeg tgory tm tourism travel turek turystyka tychy ustka walbrzych warmia warszawa waw wegrow wielun wlocl
 wloclawek wodzislaw wolomin wroclaw zachpomor zagan zarow zgora zgorzelec
pr: biz est info isla name pro prof
ps: plo sec
pt: int nome publ
pw: belau ed go ne or
py: coop mil
qa: mil name sch
re: asso nom
ro: arts firm info nom nt rec store tm www
rs: in
rw: coop mil
sa: med pub sch
sd: info med tv
se: a b bd brand c d e f fh fhsk fhv g h i k komforb kommunalforbund komvux l lanbib m n naturbruksgymn o p parti pp press r s t tm u w
 x y z
sg: per
sh: mil
sn: art gouv perso univ
so: me
ss: biz me sch
st: consulado embaixada mil principe saotome store
sv: gob red
sy: mil
th: go in mi or
tj: biz go int mil name nic test web
tm: mil nom
tn: ens fin ind info intl mincom nat perso tourism
to: mil
tr: av bbs bel biz dr gen info k12 kep mil name nc pol tel tsk tv web
tt: aero biz coop info int jobs mobi museum name pro travel
tw: club ebiz game idv mil
tz: go hotel info me mil mobi ne or sc tv
ua: cherkassy cherkasy chernigov chernihiv chernivtsi chernovtsy ck cn cr crimea cv dn dnepropetrovsk dnipropetrovsk donetsk dp if in
 ivano-frankivsk kh kharkiv kharkov kherson khmelnitskiy khmelnytskyi kiev kirovograd km kr krym ks kv kyiv lg lt lugansk lutsk lv lviv
 mk mykolaiv nikolaev od odesa odessa pl poltava rivne rovno rv sb sebastopol sevastopol sm sumy te ternopil uz uzhgorod vinnica
 vinnytsia vn volyn yalta zaporizhzhe zaporizhzhia zhitomir zhytomyr zp zt
ug: go ne or sc
uk: ltd me nhs plc police
us: ak al ar as az ca ct dc de dni fed fl ga gu hi ia id il in isa kids ks ky la ma md me mi mn mo ms mt nc nd ne nh nj nm nsn nv ny oh
 ok or pa pr ri sc sd tn tx ut va vi vt wa wi wv wy
uy: gub mil
vc: mil
ve: arts bib e12 firm gob info int mil nom rar rec store tec web
vi: k12
vn: biz health info int name pro
ye: mil
za: agric alt grondar law mil ngo nic nis nom school tm web
zm: biz info mil sch
zw: mil
"""


def _more() -> set[str]:
    found, country = set(), ""
    for word in _MORE.split():
        if word.endswith(":"):
            country = word[:-1]
        else:
            found.add(f"{word}.{country}")
    return found


#: Rules as the Public Suffix List writes them: ``co.uk``, ``*.ck`` for any name, ``!www.ck`` for an exception.
PUBLIC_SUFFIXES = frozenset({f"{name}.{country}" for name in _EVERYWHERE for country in _COUNTRIES}
                            | {f"*.{country}" for country in _ALL_NAMES} | {"!www.ck"} | _more())
